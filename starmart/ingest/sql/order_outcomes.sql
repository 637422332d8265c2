SELECT *,
       CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_purchase_timestamp IS NULL THEN 'missing_required'
            WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'repeated_key'
            WHEN order_status NOT IN (FROM order_statuses) THEN 'bad_status'
            ELSE 'landed' END AS outcome
FROM raw_orders
