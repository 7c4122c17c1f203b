WITH first_items AS (
    SELECT * FROM billing_items
    QUALIFY row_number() OVER (PARTITION BY BillingDocument, BillingDocumentItem ORDER BY page_no, page_row) = 1
), amounts AS (
    SELECT i.SalesOrder, h.TransactionCurrency, CAST(i.NetAmount AS DECIMAL(18, 3)) AS ordered,
        NULL AS billed, NULL AS document
    FROM sales_order_items i
    LEFT JOIN (SELECT DISTINCT SalesOrder, TransactionCurrency FROM sales_orders) h USING (SalesOrder)
    WHERE trim(coalesce(i.SalesDocumentRjcnReason, ''), ' ') = ''
    UNION ALL
    SELECT b.ReferenceSDDocument, b.TransactionCurrency, NULL, CAST(b.NetAmount AS DECIMAL(18, 3)), b.BillingDocument
    FROM first_items b
    WHERE trim(coalesce(b.ReferenceSDDocument, ''), ' ') <> ''
        AND NOT EXISTS (
            SELECT 1 FROM billing_headers h
            WHERE h.BillingDocument = b.BillingDocument
                AND (h.BillingDocumentIsCancelled OR trim(coalesce(h.CancelledBillingDocument, ''), ' ') <> ''))
)
SELECT SalesOrder, TransactionCurrency,
    coalesce(sum(ordered), 0) AS OrderedAmount,
    coalesce(sum(billed), 0) AS BilledAmount,
    coalesce(sum(ordered), 0) - coalesce(sum(billed), 0) AS OpenAmount,
    count(DISTINCT document) AS BillingDocuments
FROM amounts
GROUP BY SalesOrder, TransactionCurrency
