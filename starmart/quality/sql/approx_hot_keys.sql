SELECT column_name, key_value, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS total_rows
FROM (SELECT 'seller_id' AS column_name, seller_id AS key_value FROM raw_order_items
      UNION ALL SELECT 'product_id', product_id FROM raw_order_items
      UNION ALL SELECT 'customer_unique_id', customer_unique_id FROM raw_customers)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
QUALIFY approx_rows * 100 >= total_rows
