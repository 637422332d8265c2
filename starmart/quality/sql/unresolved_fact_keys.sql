WITH facts AS (
    SELECT 'fact_orders' AS fact_name, customer_key, order_purchase_date_key, NULL AS product_key, NULL AS seller_key
    FROM fact_orders
    UNION ALL SELECT 'fact_order_items', customer_key, order_purchase_date_key, product_key, seller_key
              FROM fact_order_items
    UNION ALL SELECT 'fact_payments', customer_key, order_purchase_date_key, NULL, NULL FROM fact_payments
    UNION ALL SELECT 'fact_reviews', customer_key, order_purchase_date_key, NULL, NULL FROM fact_reviews
), cells AS (
    SELECT fact_name, true AS is_row,
           unnest(['customer_key', 'order_purchase_date_key', 'product_key', 'seller_key']) AS key_column,
           unnest([customer_key, order_purchase_date_key::TEXT, product_key, seller_key]) AS cell
    FROM facts
), known AS (
    SELECT 'customer_key' AS key_column, customer_key AS cell, true AS resolves FROM dim_customers
    UNION SELECT 'order_purchase_date_key', date_key::TEXT, true FROM dim_date
    UNION SELECT 'product_key', product_key, true FROM dim_products
    UNION SELECT 'seller_key', seller_key, true FROM dim_sellers
), reported AS (
    SELECT fact_name, unnest(['customer_key', 'order_purchase_date_key']) AS key_column
    FROM unnest(['fact_orders', 'fact_order_items', 'fact_payments', 'fact_reviews']) each_fact(fact_name)
    UNION ALL SELECT 'fact_order_items', unnest(['product_key', 'seller_key'])
)
SELECT fact_name, key_column,
       count(is_row) AS row_count,
       count(is_row) - count(cell) AS null_keys,
       count(cell) - count(resolves) AS dangling_keys,
       count(resolves) AS resolved_keys
FROM reported LEFT JOIN cells USING (fact_name, key_column) LEFT JOIN known USING (key_column, cell)
GROUP BY ALL
