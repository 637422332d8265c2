SELECT extract_date, order_id, order_status, order_purchase_timestamp, watermark,
       CASE WHEN order_purchase_timestamp IS NULL THEN 'no_time'
            WHEN NOT EXISTS (FROM load_orders_incremental l
                             WHERE l.extract_date < e.extract_date AND l.order_id = e.order_id) THEN 'late_order'
            WHEN EXISTS (FROM load_orders_incremental l
                         WHERE l.extract_date < e.extract_date AND l.order_id = e.order_id
                           AND l.customer_id = e.customer_id
                           AND l.order_status IS NOT DISTINCT FROM e.order_status
                           AND l.order_purchase_timestamp = e.order_purchase_timestamp
                           AND l.order_approved_at IS NOT DISTINCT FROM e.order_approved_at
                           AND l.order_delivered_carrier_date IS NOT DISTINCT FROM e.order_delivered_carrier_date
                           AND l.order_delivered_customer_date IS NOT DISTINCT FROM e.order_delivered_customer_date
                           AND l.order_estimated_delivery_date IS NOT DISTINCT FROM e.order_estimated_delivery_date)
            THEN 'repeat'
            ELSE 'lost_update' END AS reason
FROM order_extracts e
JOIN order_file_loads USING (extract_date)
WHERE order_purchase_timestamp IS NULL OR order_purchase_timestamp <= watermark
