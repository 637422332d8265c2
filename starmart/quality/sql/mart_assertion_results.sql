WITH keyed(model_name, column_name, cells) AS (
    SELECT 'dim_date', 'date_key', list(date_key::TEXT) FROM dim_date
    UNION ALL SELECT 'dim_date', 'calendar_date', list(calendar_date::TEXT) FROM dim_date
    UNION ALL SELECT 'dim_customers', 'customer_key', list(customer_key) FROM dim_customers
    UNION ALL SELECT 'dim_customers', 'customer_id', list(customer_id) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_key', list(product_key) FROM dim_products
    UNION ALL SELECT 'dim_products', 'product_id', list(product_id) FROM dim_products
    UNION ALL SELECT 'dim_sellers', 'seller_key', list(seller_key) FROM dim_sellers
    UNION ALL SELECT 'dim_sellers', 'seller_id', list(seller_id) FROM dim_sellers
    UNION ALL SELECT 'fact_orders', 'order_key', list(order_key) FROM fact_orders
    UNION ALL SELECT 'fact_orders', 'order_id', list(order_id) FROM fact_orders
    UNION ALL SELECT 'fact_order_items', 'order_item_key', list(order_item_key) FROM fact_order_items
    UNION ALL SELECT 'fact_payments', 'payment_key', list(payment_key) FROM fact_payments
    UNION ALL SELECT 'fact_reviews', 'review_key', list(review_key) FROM fact_reviews
), counted(model_name, column_name, test_name, found) AS (
    SELECT model_name, column_name, 'not_null', len(cells) - list_count(cells) FROM keyed
    UNION ALL
    SELECT model_name, column_name, 'unique', len([n FOR n IN map_values(list_histogram(cells)) IF n > 1]) FROM keyed
    UNION ALL
    SELECT 'fact_orders', 'customer_key', 'not_null', count(*) FROM fact_orders WHERE customer_key IS NULL
    UNION ALL
    SELECT 'fact_orders', 'customer_key', 'relationships', count(customer_key)
    FROM fact_orders ANTI JOIN dim_customers USING (customer_key)
    UNION ALL
    SELECT 'fact_order_items', 'product_key', 'relationships', count(product_key)
    FROM fact_order_items ANTI JOIN dim_products USING (product_key)
    UNION ALL
    SELECT 'fact_order_items', 'seller_key', 'relationships', count(seller_key)
    FROM fact_order_items ANTI JOIN dim_sellers USING (seller_key)
    UNION ALL
    SELECT 'fact_orders', 'order_value', 'accepted_range', count(*) FROM fact_orders WHERE order_value < 0
    UNION ALL
    SELECT 'fact_payments', 'payment_value', 'accepted_range', count(*) FROM fact_payments WHERE payment_value < 0
    UNION ALL
    SELECT 'fact_reviews', 'review_score', 'accepted_range', count(*)
    FROM fact_reviews WHERE review_score NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'fact_orders', 'order_value', 'matches_payments', count(*) FROM payment_reconciliation
)
SELECT model_name, column_name, test_name, ifnull(found, 0) AS failures, failures = 0 AS passed FROM counted
