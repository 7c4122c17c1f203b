WITH @{cte_purchase_lines}
SELECT p.PurchaseOrder, p.PurchaseOrderItem, l.ScheduleLine, p.Material, p.Plant, p.StorageLocation,
    p.IsCompletelyDelivered, l.day AS ScheduleLineDeliveryDate, l.ordered AS ScheduleLineOrderQuantity,
    l.committed AS ScheduleLineCommittedQuantity
FROM purchase_order_items p
JOIN lines l ON l.PurchasingDocument = p.PurchaseOrder AND l.PurchasingDocumentItem = p.PurchaseOrderItem
