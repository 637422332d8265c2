SELECT *
FROM (SELECT * EXCLUDE (_loaded_at) FROM raw_orders WHERE _loaded_at < '2024-04-22'
      UNION ALL BY NAME
      SELECT * FROM order_extracts)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY extract_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST,
             order_status DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
