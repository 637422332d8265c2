SELECT table_name,
       CASE WHEN incomplete THEN 'missing_required' WHEN copies > 1 THEN 'repeated_key' ELSE 'landed' END AS outcome,
       count(*) AS row_count
FROM (SELECT 'geolocation' AS table_name, false AS incomplete, 1 AS copies FROM raw_geolocation
      UNION ALL SELECT 'customers', customer_id IS NULL, count(*) OVER (PARTITION BY customer_id) FROM raw_customers
      UNION ALL SELECT 'sellers', seller_id IS NULL, count(*) OVER (PARTITION BY seller_id) FROM raw_sellers
      UNION ALL SELECT 'products', product_id IS NULL, count(*) OVER (PARTITION BY product_id) FROM raw_products
      UNION ALL SELECT 'product_category_name_translation', false, count(*) OVER (PARTITION BY product_category_name)
                FROM raw_product_category_name_translation
      UNION ALL SELECT 'order_items', order_id || product_id IS NULL,
                       count(*) OVER (PARTITION BY order_id, order_item_id) FROM raw_order_items
      UNION ALL SELECT 'order_payments', order_id IS NULL,
                       count(*) OVER (PARTITION BY order_id, payment_sequential) FROM raw_order_payments
      UNION ALL SELECT 'order_reviews', order_id IS NULL, count(*) OVER (PARTITION BY review_id) FROM raw_order_reviews)
GROUP BY ALL
UNION ALL
SELECT 'orders', outcome, count(*) FROM order_outcomes GROUP BY outcome
