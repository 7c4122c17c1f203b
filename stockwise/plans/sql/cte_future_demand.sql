-- Non-rejected items of scoped, open or partly delivered headers due on or after the as-of date.
future AS (
    SELECT i.Material, i.ProductionPlant AS Plant, i.StorageLocation,
        CAST(sum(CAST(i.RequestedQuantity AS DECIMAL(18,3))) AS DECIMAL(38,3)) AS FutureRequestedQty
    FROM sales_order_items i
    WHERE coalesce(trim(i.SalesDocumentRjcnReason, ' '), '') = ''
      AND i.SalesOrder IN (
          SELECT SalesOrder FROM sales_orders
          WHERE SalesOrganization >= '7500' AND SalesOrganization < '7600'
            AND OverallTotalDeliveryStatus IN ('A', 'B')
            AND CAST(epoch_ms(TRY_CAST(regexp_extract(RequestedDeliveryDate,
                     '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) >= @{as_of})
    GROUP BY i.Material, i.ProductionPlant, i.StorageLocation
)
