WITH deliveries AS (
    SELECT DISTINCT * EXCLUDE (__metadata) FROM inbound_delivery_items
), paired AS (
    SELECT p.PurchaseOrder, p.PurchaseOrderItem, p.Material, p.Plant, p.StorageLocation,
        coalesce(CAST(p.OrderQuantity AS DECIMAL(18, 3)), 0) AS ordered,
        coalesce(CAST(d.ActualDeliveryQuantity AS DECIMAL(18, 3)), 0) AS qty,
        d.GoodsMovementStatus IS NOT DISTINCT FROM 'C' AS arrived,
        CAST(epoch_ms(TRY_CAST(regexp_extract(d.ProductAvailabilityDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) AS available
    FROM purchase_order_items p
    LEFT JOIN deliveries d
        ON d.ReferenceSDDocument = p.PurchaseOrder AND d.ReferenceSDDocumentItem = p.PurchaseOrderItem
    WHERE p.IsCompletelyDelivered = false
)
SELECT PurchaseOrder, PurchaseOrderItem, Material, Plant, StorageLocation,
    ordered AS OrderQuantity,
    sum(qty) AS AnnouncedQty,
    coalesce(sum(qty) FILTER (arrived), 0) AS ArrivedQty,
    coalesce(sum(qty) FILTER (NOT arrived), 0) AS ExpectedQty,
    ordered - sum(qty) AS OutstandingQty,
    min(available) FILTER (NOT arrived) AS NextAvailabilityDate
FROM paired
GROUP BY PurchaseOrder, PurchaseOrderItem, Material, Plant, StorageLocation, ordered
