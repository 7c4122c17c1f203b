SELECT 'SalesOrder' AS column_name, 1 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(SalesOrder) > 100) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'SalesOrderItem' AS column_name, 2 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(SalesOrderItem) > 100) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'SalesOrderItemCategory' AS column_name, 3 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(SalesOrderItemCategory) > 100) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'SalesOrderItemText' AS column_name, 4 AS position, 'VARCHAR(1000)' AS sql_type, 1000 AS width,
    CAST(count(*) FILTER (WHERE length(SalesOrderItemText) > 1000) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'Material' AS column_name, 5 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(Material) > 100) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'ProductionPlant' AS column_name, 6 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(ProductionPlant) > 100) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'StorageLocation' AS column_name, 7 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(StorageLocation) > 100) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'RequestedQuantity' AS column_name, 8 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(RequestedQuantity) > 100) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'RequestedQuantityUnit' AS column_name, 9 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(RequestedQuantityUnit) > 100) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'SalesDocumentRjcnReason' AS column_name, 10 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(SalesDocumentRjcnReason) > 100) AS BIGINT) AS too_long
FROM sales_order_items
UNION ALL
SELECT 'NetAmount' AS column_name, 11 AS position, 'VARCHAR(100)' AS sql_type, 100 AS width,
    CAST(count(*) FILTER (WHERE length(NetAmount) > 100) AS BIGINT) AS too_long
FROM sales_order_items
