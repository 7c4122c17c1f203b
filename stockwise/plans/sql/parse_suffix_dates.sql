SELECT page_no, page_row, BillingDocument, BillingDocumentItem,
    CASE WHEN regexp_matches(BillingDocumentDate, '^/Date\(-?[0-9]{1,18}([+-][0-9]{4})?\)/$') THEN epoch_ms(TRY_CAST(regexp_extract(BillingDocumentDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT))
         WHEN regexp_matches(BillingDocumentDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(BillingDocumentDate AS TIMESTAMP) END AS BillingDocumentDate,
    CASE WHEN regexp_matches(CreationDate, '^/Date\(-?[0-9]{1,18}([+-][0-9]{4})?\)/$') THEN epoch_ms(TRY_CAST(regexp_extract(CreationDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT))
         WHEN regexp_matches(CreationDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') THEN TRY_CAST(CreationDate AS TIMESTAMP) END AS CreationDate
FROM billing_items
