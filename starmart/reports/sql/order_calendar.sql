WITH purchases AS (
    SELECT order_purchase_ts::DATE AS d, count(*) AS orders FROM stg_orders WHERE d IS NOT NULL GROUP BY d
), days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM purchases
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date,
       year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       rpad(monthname(d), 9, ' ') AS month_name, day(d)::INT AS day_of_month, dayofweek(d)::INT AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name, isodow(d) > 5 AS is_weekend, weekofyear(d)::INT AS iso_week,
       ifnull(orders, 0) AS order_count
FROM days LEFT JOIN purchases USING (d)
