WITH required(model_name, column_name, cells, parents, is_key) AS (
    SELECT 'stg_customers', 'customer_id', list(customer_id), NULL, true FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'customer_unique_id', list(customer_unique_id), NULL, false FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'customer_state', list(customer_state), NULL, false FROM stg_customers
    UNION ALL SELECT 'stg_sellers', 'seller_id', list(seller_id), NULL, true FROM stg_sellers
    UNION ALL SELECT 'stg_products', 'product_id', list(product_id), NULL, true FROM stg_products
    UNION ALL SELECT 'stg_products', 'product_category_name_english', list(product_category_name_english), NULL, false
              FROM stg_products
    UNION ALL SELECT 'stg_orders', 'order_id', list(order_id), NULL, true FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'customer_id', list(customer_id), true, false FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'order_id', list(order_id), true, false FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'product_id', list(product_id), true, false FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', 'order_id', list(order_id), true, false FROM stg_order_payments
    UNION ALL SELECT 'stg_order_reviews', 'review_id', list(review_id), NULL, false FROM stg_order_reviews
    UNION ALL SELECT 'stg_order_reviews', 'order_id', list(order_id), true, false FROM stg_order_reviews
), counted(model_name, column_name, test_name, found) AS (
    SELECT model_name, column_name, 'not_null', len(cells) - list_count(cells) FROM required
    UNION ALL
    SELECT model_name, column_name, 'unique', count(key_value)
    FROM required LEFT JOIN assert_unique USING (model_name, column_name) WHERE is_key GROUP BY ALL
    UNION ALL
    SELECT model_name, column_name, 'relationships', count(missing_value)
    FROM required LEFT JOIN assert_relationships USING (model_name, column_name) WHERE parents GROUP BY ALL
    UNION ALL
    SELECT model_name, column_name, 'accepted_values', count(bad_value)
    FROM (VALUES ('stg_orders', 'order_status'), ('stg_order_payments', 'payment_type')) listed(model_name, column_name)
    LEFT JOIN assert_accepted_values USING (model_name, column_name) GROUP BY ALL
    UNION ALL
    SELECT 'stg_order_items', 'price', 'accepted_range', count(*) FROM stg_order_items WHERE price < 0
    UNION ALL
    SELECT 'stg_order_reviews', 'review_score', 'accepted_range', count(*)
    FROM stg_order_reviews WHERE review_score NOT BETWEEN 1 AND 5
)
SELECT model_name, column_name, test_name, ifnull(found, 0) AS failures, failures = 0 AS passed FROM counted
