-- Schedule lines of purchase items not completely delivered, grouped by the item's location.
po_lines AS (
    SELECT PurchasingDocument, PurchasingDocumentItem,
        CAST(ScheduleLineOrderQuantity AS DECIMAL(18,3)) AS ordered,
        CAST(ScheduleLineCommittedQuantity AS DECIMAL(18,3)) AS committed,
        coalesce(nullif(CAST(ScheduleLineCommittedQuantity AS DECIMAL(18,3)), 0),
                 CAST(ScheduleLineOrderQuantity AS DECIMAL(18,3))) AS effective,
        CAST(epoch_ms(TRY_CAST(regexp_extract(ScheduleLineDeliveryDate,
             '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) AS due_day
    FROM purchase_schedule_lines
),
purchase AS (
    SELECT p.Material, p.Plant, p.StorageLocation,
        CAST(sum(l.ordered) AS DECIMAL(38,3)) AS PurchaseOrderQtyOrdered,
        CAST(sum(l.committed) AS DECIMAL(38,3)) AS PurchaseOrderQtyCommitted,
        CAST(sum(CASE WHEN l.due_day >= @{as_of} THEN l.effective ELSE 0 END) AS DECIMAL(38,3)) AS FuturePurchaseOrderQty,
        CAST(sum(l.effective) AS DECIMAL(38,3)) AS PurchaseOrderQtyATP
    FROM purchase_order_items p
    JOIN po_lines l ON l.PurchasingDocument = p.PurchaseOrder AND l.PurchasingDocumentItem = p.PurchaseOrderItem
    WHERE p.IsCompletelyDelivered = false
    GROUP BY p.Material, p.Plant, p.StorageLocation
)
