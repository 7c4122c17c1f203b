WITH days AS (
    SELECT CAST(epoch_ms(TRY_CAST(regexp_extract(RequestedDeliveryDate, '^/Date\((-?[0-9]+)([+-][0-9]{4})?\)/$', 1) AS BIGINT)) AS DATE) AS day_date,
        SalesOrder
    FROM sales_orders
)
SELECT day_date, CAST(year(day_date) AS INTEGER) AS year, CAST(quarter(day_date) AS INTEGER) AS quarter,
    CAST(month(day_date) AS INTEGER) AS month, CAST(day(day_date) AS INTEGER) AS day,
    CAST(isodow(day_date) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(day_date) AS INTEGER) AS week_of_year,
    dayname(day_date) AS day_name, monthname(day_date) AS month_name,
    CASE WHEN isodow(day_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    CAST(count(DISTINCT SalesOrder) AS BIGINT) AS orders
FROM days WHERE day_date IS NOT NULL
GROUP BY day_date
