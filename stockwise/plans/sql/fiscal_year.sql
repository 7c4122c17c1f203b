SELECT DISTINCT SalesOrder,
    CAST(epoch_ms(TRY_CAST(regexp_extract(CreationDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) AS CreationDay,
    CAST(year(CAST(epoch_ms(TRY_CAST(regexp_extract(CreationDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) - INTERVAL 3 MONTH)
         AS INTEGER) AS fiscal_year
FROM sales_orders
