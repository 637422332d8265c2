SELECT 'stg_customers' AS model_name, 'customer_unique_id' AS column_name, customer_id AS row_ref
FROM stg_customers WHERE customer_unique_id IS NULL
UNION ALL SELECT 'stg_customers', 'customer_state', customer_id FROM stg_customers WHERE customer_state IS NULL
UNION ALL SELECT 'stg_order_reviews', 'review_id', order_id FROM stg_order_reviews WHERE review_id IS NULL
UNION ALL SELECT 'fact_orders', 'customer_key', order_id FROM fact_orders WHERE customer_key IS NULL
