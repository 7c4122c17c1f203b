-- NULL and '' are both written as an empty field and read back as NULL.
SELECT nullif(SalesOrder, '') AS SalesOrder,
    nullif(SalesOrderItem, '') AS SalesOrderItem,
    nullif(SalesOrderItemCategory, '') AS SalesOrderItemCategory,
    nullif(SalesOrderItemText, '') AS SalesOrderItemText,
    nullif(Material, '') AS Material,
    nullif(ProductionPlant, '') AS ProductionPlant,
    nullif(StorageLocation, '') AS StorageLocation,
    nullif(RequestedQuantity, '') AS RequestedQuantity,
    nullif(RequestedQuantityUnit, '') AS RequestedQuantityUnit,
    nullif(SalesDocumentRjcnReason, '') AS SalesDocumentRjcnReason,
    nullif(NetAmount, '') AS NetAmount
FROM sales_order_items
