SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(DISTINCT Product) AS BIGINT) AS distinct_keys, count(DISTINCT Product) = count(*) AS is_unique
FROM products
UNION ALL
SELECT 'sales_orders', count(*), count(DISTINCT SalesOrder), count(DISTINCT SalesOrder) = count(*) FROM sales_orders
UNION ALL
SELECT 'sales_order_items', count(*),
    count(DISTINCT (SalesOrder, SalesOrderItem)) FILTER (WHERE SalesOrder IS NOT NULL AND SalesOrderItem IS NOT NULL),
    count(DISTINCT (SalesOrder, SalesOrderItem)) FILTER (WHERE SalesOrder IS NOT NULL AND SalesOrderItem IS NOT NULL) = count(*)
FROM sales_order_items
UNION ALL
SELECT 'billing_items', count(*),
    count(DISTINCT (BillingDocument, BillingDocumentItem)) FILTER (WHERE BillingDocument IS NOT NULL AND BillingDocumentItem IS NOT NULL),
    count(DISTINCT (BillingDocument, BillingDocumentItem)) FILTER (WHERE BillingDocument IS NOT NULL AND BillingDocumentItem IS NOT NULL) = count(*)
FROM billing_items
UNION ALL
SELECT 'stock_lines', count(*), count(*) FILTER (WHERE rn = 1 AND all_set), count(*) FILTER (WHERE rn = 1 AND all_set) = count(*)
FROM (
    SELECT row_number() OVER (PARTITION BY Material, Plant, StorageLocation, Batch, Supplier, Customer, WBSElementInternalID,
                              SDDocument, SDDocumentItem, InventorySpecialStockType, InventoryStockType) AS rn,
        Material IS NOT NULL AND Plant IS NOT NULL AND StorageLocation IS NOT NULL AND Batch IS NOT NULL
        AND Supplier IS NOT NULL AND Customer IS NOT NULL AND WBSElementInternalID IS NOT NULL AND SDDocument IS NOT NULL
        AND SDDocumentItem IS NOT NULL AND InventorySpecialStockType IS NOT NULL AND InventoryStockType IS NOT NULL AS all_set
    FROM stock_lines
)
