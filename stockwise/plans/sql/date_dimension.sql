WITH days AS (
    SELECT CAST(epoch_ms(TRY_CAST(regexp_extract(CreationDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) AS d FROM sales_orders
    UNION ALL
    SELECT CAST(epoch_ms(TRY_CAST(regexp_extract(RequestedDeliveryDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) FROM sales_orders
),
span AS (SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi FROM days),
calendar AS (
    SELECT CAST(g.t AS DATE) AS day FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP),
                                                         INTERVAL 1 DAY) AS g(t)
)
SELECT CAST(day AS TIMESTAMP) AS date, day AS date_short, CAST(year(day) AS INTEGER) AS year,
    CAST(quarter(day) AS INTEGER) AS quarter, CAST(month(day) AS INTEGER) AS month, CAST(day(day) AS INTEGER) AS day,
    CAST(isodow(day) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(day) AS INTEGER) AS week_of_year,
    dayname(day) AS day_name, monthname(day) AS month_name,
    CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CAST(year(day - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year
FROM calendar
