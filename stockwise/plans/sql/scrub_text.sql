SELECT replace(replace(coalesce(CAST(SalesOrder AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS SalesOrder,
    replace(replace(coalesce(CAST(SalesOrderItem AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS SalesOrderItem,
    replace(replace(coalesce(CAST(SalesOrderItemCategory AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS SalesOrderItemCategory,
    replace(replace(coalesce(CAST(SalesOrderItemText AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS SalesOrderItemText,
    replace(replace(coalesce(CAST(Material AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS Material,
    replace(replace(coalesce(CAST(ProductionPlant AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS ProductionPlant,
    replace(replace(coalesce(CAST(StorageLocation AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS StorageLocation,
    replace(replace(coalesce(CAST(RequestedQuantity AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS RequestedQuantity,
    replace(replace(coalesce(CAST(RequestedQuantityUnit AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS RequestedQuantityUnit,
    replace(replace(coalesce(CAST(SalesDocumentRjcnReason AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS SalesDocumentRjcnReason,
    replace(replace(coalesce(CAST(NetAmount AS VARCHAR), ''), chr(13), ' '), chr(10), ' ') AS NetAmount
FROM sales_order_items
