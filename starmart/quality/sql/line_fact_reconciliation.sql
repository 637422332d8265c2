WITH with_customers AS (
    SELECT price, product_id, seller_id FROM int_order_items_enriched LEFT JOIN dim_customers USING (customer_id)
), totals(position, step, line_count, prices) AS (
    SELECT 1, 'staged', count(*), sum(price) FROM stg_order_items
    UNION ALL SELECT 2, 'unknown_orders', count(*), sum(price)
              FROM stg_order_items SEMI JOIN stg_orders USING (order_id)
    UNION ALL SELECT 3, 'repeated_orders', count(*), sum(price) FROM int_order_items_enriched
    UNION ALL SELECT 4, 'repeated_customers', count(*), sum(price) FROM with_customers
    UNION ALL SELECT 5, 'repeated_products', count(*), sum(price)
              FROM with_customers LEFT JOIN dim_products USING (product_id)
    UNION ALL SELECT 6, 'repeated_sellers', count(*), sum(price) FROM fact_order_items
)
SELECT position, step, line_count, ifnull(prices, 0)::DECIMAL(22, 2) AS merchandise_value,
       line_count - lag(line_count, 1, 0) OVER (ORDER BY position) AS line_change,
       (ifnull(prices, 0) - ifnull(lag(prices) OVER (ORDER BY position), 0))::DECIMAL(22, 2) AS value_change
FROM totals
