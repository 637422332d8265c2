SELECT 'stg_orders' AS model_name, 'customer_id' AS column_name, 'stg_customers' AS parent_model,
       customer_id AS missing_value, order_id
FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
UNION ALL
SELECT 'stg_order_items', 'product_id', 'stg_products', product_id, order_id
FROM stg_order_items ANTI JOIN stg_products USING (product_id)
UNION ALL
SELECT model_name, 'order_id', 'stg_orders', order_id, order_id
FROM (SELECT 'stg_order_items' AS model_name, order_id FROM stg_order_items
      UNION ALL SELECT 'stg_order_payments', order_id FROM stg_order_payments
      UNION ALL SELECT 'stg_order_reviews', order_id FROM stg_order_reviews)
ANTI JOIN stg_orders USING (order_id)
