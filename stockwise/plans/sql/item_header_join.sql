SELECT i.SalesOrder, i.SalesOrderItem, i.Material, i.ProductionPlant, i.StorageLocation, i.RequestedQuantity,
    i.SalesDocumentRjcnReason, h.SalesOrganization, h.OverallTotalDeliveryStatus,
    CAST(epoch_ms(TRY_CAST(regexp_extract(h.RequestedDeliveryDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) AS RequestedDeliveryDate
FROM sales_order_items i
JOIN (SELECT DISTINCT SalesOrder, SalesOrganization, OverallTotalDeliveryStatus, RequestedDeliveryDate
      FROM sales_orders WHERE SalesOrganization >= '7500' AND SalesOrganization < '7600') h
  ON h.SalesOrder = i.SalesOrder
