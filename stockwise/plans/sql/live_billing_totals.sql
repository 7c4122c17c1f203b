WITH fetched AS (
    SELECT *, row_number() OVER (PARTITION BY BillingDocument, BillingDocumentItem ORDER BY page_no, page_row) AS copy
    FROM billing_items
),
cancelled AS (
    SELECT BillingDocument FROM billing_headers
    WHERE BillingDocumentIsCancelled OR trim(coalesce(CancelledBillingDocument, ''), ' ') <> ''
)
SELECT CAST(epoch_ms(CAST(regexp_extract(BillingDocumentDate, '(-?\d+)', 1) AS BIGINT)) AS DATE) AS BillingDay,
       SalesOrganization, TransactionCurrency,
       CAST(sum(coalesce(CAST(NetAmount AS DECIMAL(18, 3)), 0)) AS DECIMAL(38, 3)) AS BilledAmount,
       count(*) AS BilledItems
FROM fetched
WHERE copy = 1 AND BillingDocument NOT IN (SELECT BillingDocument FROM cancelled)
GROUP BY ALL
