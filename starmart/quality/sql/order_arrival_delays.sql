SELECT (_loaded_at::DATE - order_purchase_timestamp::DATE)::INT AS delay_days, count(*) AS order_count,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS arrived_share
FROM (SELECT min(_loaded_at) AS _loaded_at, min(order_purchase_timestamp) AS order_purchase_timestamp
      FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY delay_days
