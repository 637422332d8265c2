WITH places AS (
    SELECT customer_key, min([ifnull(customer_state, 'unknown'), ifnull(customer_city, 'unknown')]) AS place
    FROM dim_customers GROUP BY ALL
), placed AS (
    SELECT ifnull(place[1], 'unknown') AS state, ifnull(place[2], 'unknown') AS city, order_value
    FROM sold_orders LEFT JOIN places USING (customer_key)
)
SELECT geo_level, state AS customer_state, city AS customer_city, count(*) AS order_count,
       sum(order_value)::DECIMAL(22, 2) AS revenue, sum(order_value)::DOUBLE / count(*) AS avg_order_value
FROM (SELECT 'city' AS geo_level, * FROM placed
      UNION ALL SELECT 'state', state, NULL, order_value FROM placed
      UNION ALL SELECT 'all', NULL, NULL, order_value FROM placed)
GROUP BY ALL
