SELECT SalesOrder, SalesOrderItem,
    CAST(sum(CAST(ScheduleLineOrderQuantity AS DECIMAL(18,3))) AS DECIMAL(38,3)) AS ScheduleLineOrderQuantity,
    CAST(sum(CAST(ConfdOrderQtyByMatlAvailCheck AS DECIMAL(18,3))) AS DECIMAL(38,3)) AS ConfdOrderQtyByMatlAvailCheck,
    CAST(sum(CAST(DeliveredQtyInOrderQtyUnit AS DECIMAL(18,3))) AS DECIMAL(38,3)) AS DeliveredQtyInOrderQtyUnit,
    CAST(sum(CAST(OpenConfdDelivQtyInOrdQtyUnit AS DECIMAL(18,3))) AS DECIMAL(38,3)) AS OpenConfdDelivQtyInOrdQtyUnit
FROM sales_schedule_lines
GROUP BY SalesOrder, SalesOrderItem
