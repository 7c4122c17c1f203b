SELECT page_no, page_row, BillingDocument, BillingDocumentItem, CreationTime,
    CASE WHEN regexp_matches(CreationTime, '^PT[0-9]{1,9}H[0-9]{1,9}M[0-9]{1,9}S$') THEN to_seconds(
        CAST(regexp_extract(CreationTime, '^PT([0-9]+)H', 1) AS BIGINT) * 3600
        + CAST(regexp_extract(CreationTime, 'H([0-9]+)M', 1) AS BIGINT) * 60
        + CAST(regexp_extract(CreationTime, 'M([0-9]+)S$', 1) AS BIGINT)) END AS CreationTime_td
FROM billing_items
