SELECT *, count(*) AS row_count
FROM (SELECT 'stg_customers' AS model_name, 'customer_id' AS column_name, customer_id AS key_value FROM stg_customers
      UNION ALL SELECT 'stg_sellers', 'seller_id', seller_id FROM stg_sellers
      UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
      UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
      UNION ALL SELECT 'fact_order_items', 'order_item_key', order_item_key FROM fact_order_items
      UNION ALL SELECT 'fact_payments', 'payment_key', payment_key FROM fact_payments
      UNION ALL SELECT 'fact_reviews', 'review_key', review_key FROM fact_reviews)
GROUP BY ALL
HAVING count(key_value) > 1
