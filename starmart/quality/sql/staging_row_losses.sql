SELECT *, row_count / sum(row_count) OVER (PARTITION BY table_name) AS share
FROM (SELECT table_name,
             CASE WHEN no_id THEN 'missing_id' WHEN in_range IS NULL THEN 'missing_value'
                  WHEN in_range THEN 'kept' ELSE 'out_of_range' END AS outcome,
             count(*) AS row_count
      FROM (SELECT 'orders' AS table_name, order_id || customer_id IS NULL AS no_id, true AS in_range FROM raw_orders
            UNION ALL SELECT 'order_items', order_id || product_id IS NULL, price >= 0 FROM raw_order_items
            UNION ALL SELECT 'order_payments', order_id IS NULL, payment_value >= 0 FROM raw_order_payments
            UNION ALL SELECT 'order_reviews', order_id IS NULL, review_score::INT BETWEEN 1 AND 5 FROM raw_order_reviews
            UNION ALL SELECT 'customers', customer_id IS NULL, true FROM raw_customers
            UNION ALL SELECT 'sellers', seller_id IS NULL, true FROM raw_sellers
            UNION ALL SELECT 'products', product_id IS NULL, true FROM raw_products)
      GROUP BY ALL)
