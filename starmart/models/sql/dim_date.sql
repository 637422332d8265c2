SELECT strftime(d, '%Y%m%d')::INT AS date_key,
       d::DATE AS calendar_date,
       year(d)::INT AS year,
       quarter(d)::INT AS quarter,
       month(d)::INT AS month,
       rpad(monthname(d), 9, ' ') AS month_name,
       day(d)::INT AS day_of_month,
       dayofweek(d)::INT AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name,
       dayname(d) IN ('Saturday', 'Sunday') AS is_weekend,
       week(d)::INT AS iso_week
FROM range(DATE '2023-01-01', DATE '2025-07-01', INTERVAL 1 DAY) days(d)
