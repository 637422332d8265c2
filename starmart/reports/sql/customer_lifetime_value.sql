SELECT customer_unique_id,
       count(DISTINCT order_id) AS order_count,
       sum(order_value)::DECIMAL(22, 2) AS lifetime_value,
       min(order_purchase_ts) AS first_purchase_ts,
       max(order_purchase_ts) AS last_purchase_ts,
       (DATE '2024-07-01' - last_purchase_ts::DATE)::INT AS recency_days,
       nullif(max(order_purchase_ts::DATE - previous::DATE), 0)::INT AS longest_gap_days
FROM (SELECT *, lag(order_purchase_ts) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_ts) AS previous
      FROM sold_orders JOIN customer_persons USING (customer_key)
      WHERE order_purchase_ts IS NOT NULL)
GROUP BY customer_unique_id
