WITH volume AS (
    SELECT seller_key, count(*) AS line_count, sum(price)::DECIMAL(22, 2) AS merchandise_value,
           count(DISTINCT product_key) AS product_count
    FROM fact_order_items GROUP BY ALL
), taken_part AS (
    SELECT DISTINCT seller_key, order_id FROM fact_order_items
), outcomes AS (
    SELECT seller_key, count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders,
           count(DISTINCT order_id) FILTER (was_late) AS late_orders,
           late_orders / nullif(count(DISTINCT order_id) FILTER (was_late IS NOT NULL), 0) AS late_share
    FROM taken_part JOIN fact_orders USING (order_id) GROUP BY seller_key
), ratings AS (
    SELECT seller_key, avg(avg_review_score) AS avg_review_score
    FROM taken_part JOIN (SELECT DISTINCT order_id, avg_review_score FROM fact_orders) USING (order_id) GROUP BY ALL
)
SELECT * EXCLUDE (seller_key)
FROM (SELECT DISTINCT seller_key, seller_id FROM dim_sellers)
JOIN volume USING (seller_key) JOIN outcomes USING (seller_key) JOIN ratings USING (seller_key)
