WITH cells AS (
    SELECT *, name IN ('order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                       'order_delivered_customer_date', 'order_estimated_delivery_date') AS is_time
    FROM csv_cells WHERE feed_name = 'orders'
), problems AS (
    SELECT record_id,
           CASE WHEN bool_or(NOT is_time AND name NOT IN ('order_id', 'customer_id', 'order_status'))
                THEN 'unknown_column'
                WHEN bool_or(name IS NULL) THEN 'extra_fields'
                WHEN bool_or(is_time AND as_text IS NOT NULL AND as_time IS NULL) THEN 'bad_value' END AS problem
    FROM cells GROUP BY record_id
)
SELECT p.record_id, problem,
       max(as_text) FILTER (name = 'order_id') AS order_id,
       max(as_text) FILTER (name = 'customer_id') AS customer_id,
       max(as_text) FILTER (name = 'order_status') AS order_status,
       max(as_time) FILTER (name = 'order_purchase_timestamp') AS order_purchase_timestamp,
       max(as_time) FILTER (name = 'order_approved_at') AS order_approved_at,
       max(as_time) FILTER (name = 'order_delivered_carrier_date') AS order_delivered_carrier_date,
       max(as_time) FILTER (name = 'order_delivered_customer_date') AS order_delivered_customer_date,
       max(as_time) FILTER (name = 'order_estimated_delivery_date') AS order_estimated_delivery_date,
       if(problem IS NULL, TIMESTAMP '2024-07-01 03:30:00', NULL) AS _loaded_at
FROM problems p LEFT JOIN cells c ON c.record_id = p.record_id AND problem IS NULL
GROUP BY p.record_id, problem
