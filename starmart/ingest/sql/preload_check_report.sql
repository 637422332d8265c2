WITH null_counts(table_name, name, n) AS (
    SELECT 'orders', 'order_id', count(*) - count(order_id) FROM raw_orders
    UNION ALL SELECT 'orders', 'customer_id', count(*) - count(customer_id) FROM raw_orders
    UNION ALL SELECT 'orders', 'order_purchase_timestamp', count(*) - count(order_purchase_timestamp) FROM raw_orders
    UNION ALL SELECT 'customers', 'customer_id', count(*) - count(customer_id) FROM raw_customers
    UNION ALL SELECT 'sellers', 'seller_id', count(*) - count(seller_id) FROM raw_sellers
    UNION ALL SELECT 'products', 'product_id', count(*) - count(product_id) FROM raw_products
    UNION ALL SELECT 'order_items', 'order_id', count(*) - count(order_id) FROM raw_order_items
    UNION ALL SELECT 'order_items', 'product_id', count(*) - count(product_id) FROM raw_order_items
    UNION ALL SELECT 'order_payments', 'order_id', count(*) - count(order_id) FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', 'order_id', count(*) - count(order_id) FROM raw_order_reviews
), surplus(table_name, names, n) AS (
    SELECT 'orders', ['order_id'], count(*) - count(DISTINCT [order_id]) FROM raw_orders
    UNION ALL SELECT 'customers', ['customer_id'], count(*) - count(DISTINCT [customer_id]) FROM raw_customers
    UNION ALL SELECT 'sellers', ['seller_id'], count(*) - count(DISTINCT [seller_id]) FROM raw_sellers
    UNION ALL SELECT 'products', ['product_id'], count(*) - count(DISTINCT [product_id]) FROM raw_products
    UNION ALL SELECT 'product_category_name_translation', ['product_category_name'],
                     count(*) - count(DISTINCT [product_category_name]) FROM raw_product_category_name_translation
    UNION ALL SELECT 'order_items', ['order_id', 'order_item_id'],
                     count(*) - count(DISTINCT [order_id, order_item_id]) FROM raw_order_items
    UNION ALL SELECT 'order_payments', ['order_id', 'payment_sequential'],
                     count(*) - count(DISTINCT [order_id, payment_sequential]) FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', ['review_id'], count(*) - count(DISTINCT [review_id]) FROM raw_order_reviews
)
SELECT table_name, 'not_null:' || name AS check_name, n = 0 AS passed, n AS failed_rows,
       n || ' null values in ' || name AS details
FROM null_counts
UNION ALL
SELECT table_name, 'unique:' || array_to_string(names, '+'), n = 0, n,
       n || ' duplicate rows on [''' || array_to_string(names, ''', ''') || ''']'
FROM surplus
UNION ALL
SELECT 'orders', 'accepted_values:order_status', count(*) = 0, count(*),
       count(*) || ' rows with order_status outside ['''
       || (SELECT string_agg(status, ''', ''' ORDER BY status) FROM order_statuses) || ''']'
FROM raw_orders WHERE order_status NOT IN (FROM order_statuses)
UNION ALL
SELECT table_name, 'row_count_min', row_count > 0, (row_count = 0)::BIGINT, row_count || ' rows loaded, expected >= 1'
FROM landing_sizes WHERE table_name <> 'orders'
