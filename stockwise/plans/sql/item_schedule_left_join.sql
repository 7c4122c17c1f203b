SELECT i.SalesOrder, i.SalesOrderItem, i.Material, i.ProductionPlant, i.StorageLocation,
    CAST(i.RequestedQuantity AS DECIMAL(18,3)) AS RequestedQuantity,
    CAST((SELECT sum(CAST(l.ScheduleLineOrderQuantity AS DECIMAL(18,3))) FROM sales_schedule_lines l
          WHERE l.SalesOrder = i.SalesOrder AND l.SalesOrderItem = i.SalesOrderItem) AS DECIMAL(38,3)) AS ScheduleLineOrderQuantity,
    CAST((SELECT sum(CAST(l.ConfdOrderQtyByMatlAvailCheck AS DECIMAL(18,3))) FROM sales_schedule_lines l
          WHERE l.SalesOrder = i.SalesOrder AND l.SalesOrderItem = i.SalesOrderItem) AS DECIMAL(38,3)) AS ConfdOrderQtyByMatlAvailCheck,
    CAST((SELECT sum(CAST(l.DeliveredQtyInOrderQtyUnit AS DECIMAL(18,3))) FROM sales_schedule_lines l
          WHERE l.SalesOrder = i.SalesOrder AND l.SalesOrderItem = i.SalesOrderItem) AS DECIMAL(38,3)) AS DeliveredQtyInOrderQtyUnit,
    CAST((SELECT sum(CAST(l.OpenConfdDelivQtyInOrdQtyUnit AS DECIMAL(18,3))) FROM sales_schedule_lines l
          WHERE l.SalesOrder = i.SalesOrder AND l.SalesOrderItem = i.SalesOrderItem) AS DECIMAL(38,3)) AS OpenConfdDelivQtyInOrdQtyUnit,
    CAST((SELECT count(*) FROM sales_schedule_lines l
          WHERE l.SalesOrder = i.SalesOrder AND l.SalesOrderItem = i.SalesOrderItem) AS BIGINT) AS ScheduleLines
FROM sales_order_items i
