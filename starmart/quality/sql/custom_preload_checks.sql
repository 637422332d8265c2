SELECT position, check_name, failed_rows = 0 AS passed, failed_rows,
       max(failed_rows) OVER () = 0 AS gate_passed,
       (sum(failed_rows) OVER ())::BIGINT AS rows_rejected
FROM (SELECT 1 AS position, 'non_negative:price' AS check_name, count(*) AS failed_rows
      FROM raw_order_items WHERE price < 0
      UNION ALL SELECT 2, 'non_negative:freight_value', count(*) FROM raw_order_items WHERE freight_value < 0
      UNION ALL SELECT 3, 'whole_cents:price', count(*) FROM raw_order_items WHERE price <> round(price, 2)
      UNION ALL SELECT 4, 'not_null:seller_id', count(*) FROM raw_order_items WHERE seller_id IS NULL
      UNION ALL SELECT 5, 'row_count_min', greatest(10000 - count(*), 0) FROM raw_order_items)
