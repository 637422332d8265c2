SELECT seller_id,
       count(*) AS due_lines,
       count(*) FILTER (order_delivered_carrier_ts > shipping_limit_ts) AS late_lines,
       count(*) - count(order_delivered_carrier_ts) AS unshipped_lines,
       (late_lines + unshipped_lines) / due_lines AS missed_share,
       avg((epoch_us(order_delivered_carrier_ts) - epoch_us(shipping_limit_ts)) / 3600e6)
       FILTER (order_delivered_carrier_ts > shipping_limit_ts) AS mean_hours_late
FROM stg_order_items JOIN stg_orders USING (order_id)
WHERE shipping_limit_ts < '2024-07-01 03:30:00' AND order_status <> 'canceled' AND order_status <> 'unavailable'
GROUP BY seller_id
