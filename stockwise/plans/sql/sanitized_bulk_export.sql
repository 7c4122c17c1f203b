SELECT replace(replace(coalesce(CAST(PurchaseOrder AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS PurchaseOrder,
    replace(replace(coalesce(CAST(PurchaseOrderItem AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS PurchaseOrderItem,
    replace(replace(coalesce(CAST(PurchaseOrderItemText AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS PurchaseOrderItemText,
    replace(replace(coalesce(CAST(Material AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS Material,
    replace(replace(coalesce(CAST(Plant AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS Plant,
    replace(replace(coalesce(CAST(StorageLocation AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS StorageLocation,
    replace(replace(coalesce(CAST(OrderQuantity AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS OrderQuantity,
    replace(replace(coalesce(CAST(PurchaseOrderQuantityUnit AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS PurchaseOrderQuantityUnit,
    replace(replace(coalesce(CAST(IsCompletelyDelivered AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS IsCompletelyDelivered,
    replace(replace(coalesce(CAST(GoodsReceiptIsExpected AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS GoodsReceiptIsExpected,
    replace(replace(coalesce(CAST(PurchasingDocumentDeletionCode AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS PurchasingDocumentDeletionCode,
    replace(replace(coalesce(CAST(NetPriceAmount AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS NetPriceAmount,
    replace(replace(coalesce(CAST(DocumentCurrency AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS DocumentCurrency
FROM purchase_order_items
