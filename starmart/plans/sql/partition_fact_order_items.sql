WITH earlier AS (
    SELECT strftime(order_purchase_timestamp, '%Y%m')::INT AS purchase_month, count(*) AS row_count
    FROM (FROM raw_orders WHERE _loaded_at < '2024-06-05' AND customer_id IS NOT NULL)
    JOIN stg_order_items USING (order_id)
    LEFT JOIN dim_customers USING (customer_id)
    LEFT JOIN dim_products USING (product_id)
    LEFT JOIN dim_sellers USING (seller_id)
    GROUP BY ALL
), later AS (
    SELECT order_purchase_date_key // 100 AS purchase_month, count(*) AS row_count, sum(price) AS sold
    FROM fact_order_items GROUP BY ALL
)
SELECT l.purchase_month, ifnull(e.row_count, 0) AS rows_before, l.row_count,
       sold::DECIMAL(22, 2) AS merchandise_value, l.row_count > rows_before AS rewritten
FROM later l LEFT JOIN earlier e ON e.purchase_month IS NOT DISTINCT FROM l.purchase_month
