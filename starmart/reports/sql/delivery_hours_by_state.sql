SELECT ifnull(state, 'unknown') AS customer_state, list(hours ORDER BY hours) AS rising_hours
FROM (SELECT customer_id, (epoch_us(order_delivered_customer_ts) - epoch_us(order_purchase_ts)) / 3.6e9 AS hours
      FROM stg_orders)
LEFT JOIN (SELECT customer_id, min(customer_state) AS state FROM dim_customers GROUP BY ALL) USING (customer_id)
WHERE hours IS NOT NULL
GROUP BY ALL
