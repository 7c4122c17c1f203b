WITH first_fetched AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY BillingDocument, BillingDocumentItem ORDER BY page_no, page_row) AS rn
        FROM billing_items
    ) WHERE rn = 1
)
SELECT BillingDocument, BillingDocumentItem, SalesOrganization, Material, BillingQuantity, BillingQuantityUnit,
    NetAmount, TransactionCurrency, ReferenceSDDocument,
    CASE WHEN regexp_matches(BillingDocumentDate, '^/Date\(-?[0-9]{1,18}([+-][0-9]{4})?\)/$') THEN epoch_ms(TRY_CAST(regexp_extract(BillingDocumentDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT))
         WHEN regexp_matches(BillingDocumentDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(BillingDocumentDate AS TIMESTAMP) END AS BillingDocumentDate,
    CASE WHEN regexp_matches(CreationDate, '^/Date\(-?[0-9]{1,18}([+-][0-9]{4})?\)/$') THEN epoch_ms(TRY_CAST(regexp_extract(CreationDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT))
         WHEN regexp_matches(CreationDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CreationDate AS TIMESTAMP) END AS CreationDate,
    CreationTime,
    CASE WHEN regexp_matches(CreationTime, '^PT[0-9]{1,9}H[0-9]{1,9}M[0-9]{1,9}S$') THEN to_seconds(
        CAST(regexp_extract(CreationTime, '^PT([0-9]+)H', 1) AS BIGINT) * 3600
        + CAST(regexp_extract(CreationTime, 'H([0-9]+)M', 1) AS BIGINT) * 60
        + CAST(regexp_extract(CreationTime, 'M([0-9]+)S$', 1) AS BIGINT)) END AS CreationTime_td,
    CASE WHEN regexp_matches(CreationDate, '^/Date\(-?[0-9]{1,18}([+-][0-9]{4})?\)/$') THEN epoch_ms(TRY_CAST(regexp_extract(CreationDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT))
         WHEN regexp_matches(CreationDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CreationDate AS TIMESTAMP) END
    + CASE WHEN regexp_matches(CreationTime, '^PT[0-9]{1,9}H[0-9]{1,9}M[0-9]{1,9}S$') THEN to_seconds(
        CAST(regexp_extract(CreationTime, '^PT([0-9]+)H', 1) AS BIGINT) * 3600
        + CAST(regexp_extract(CreationTime, 'H([0-9]+)M', 1) AS BIGINT) * 60
        + CAST(regexp_extract(CreationTime, 'M([0-9]+)S$', 1) AS BIGINT)) END AS CreationDateTime
FROM first_fetched
