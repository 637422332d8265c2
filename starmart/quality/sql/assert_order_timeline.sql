SELECT order_id, lag(step) OVER steps AS previous_step, step, lag(step_ts) OVER steps AS previous_ts, step_ts
FROM (SELECT order_id, listing,
             unnest([1, 2, 3, 4]) AS number,
             unnest(['purchase', 'approved', 'carrier', 'delivered']) AS step,
             unnest([order_purchase_ts, order_approved_ts, order_delivered_carrier_ts, order_delivered_customer_ts])
             AS step_ts
      FROM (SELECT *, row_number() OVER () AS listing FROM stg_orders))
WHERE step_ts IS NOT NULL
WINDOW steps AS (PARTITION BY listing ORDER BY number)
QUALIFY step_ts < previous_ts
