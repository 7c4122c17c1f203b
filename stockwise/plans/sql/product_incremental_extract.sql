SELECT * EXCLUDE (__metadata) FROM products
WHERE epoch_ms(TRY_CAST(regexp_extract(LastChangeDateTime, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) > @{last_run}
