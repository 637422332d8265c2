SELECT table_name,
       max_loaded_at,
       (epoch_us(TIMESTAMP '2024-07-01 03:30:00') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
       CASE WHEN age_hours <= 26 THEN 'pass' WHEN age_hours <= 50 THEN 'warn' ELSE 'error' END AS status,
       bool_or(status = 'error') OVER () AS blocks_build
FROM landing_sizes
