SELECT order_id,
       customer_id,
       lower(trim(order_status, ' ')) AS order_status,
       order_purchase_timestamp AS order_purchase_ts,
       order_approved_at AS order_approved_ts,
       order_delivered_carrier_date AS order_delivered_carrier_ts,
       order_delivered_customer_date AS order_delivered_customer_ts,
       order_estimated_delivery_date AS order_estimated_delivery_ts,
       trunc((epoch_us(order_delivered_customer_ts) - epoch_us(order_purchase_ts)) / 86400e6)::BIGINT AS delivery_days,
       order_delivered_customer_ts > order_estimated_delivery_ts AS was_late
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
