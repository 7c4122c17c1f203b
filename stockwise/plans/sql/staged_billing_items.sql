-- STG_BillingItem: the first fetched copy per document and item, epoch-text columns decoded.
SELECT BillingDocument,
    BillingDocumentItem,
    SalesOrganization,
    Material,
    BillingQuantity,
    BillingQuantityUnit,
    NetAmount,
    TransactionCurrency,
    ReferenceSDDocument,
    epoch_ms(TRY_CAST(regexp_extract(BillingDocumentDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS BillingDocumentDate,
    epoch_ms(TRY_CAST(regexp_extract(CreationDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS CreationDate,
    CreationTime
FROM (
    SELECT *, row_number() OVER (PARTITION BY BillingDocument, BillingDocumentItem ORDER BY page_no, page_row) AS rn
    FROM billing_items
) WHERE rn = 1
