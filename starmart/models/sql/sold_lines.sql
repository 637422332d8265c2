SELECT * FROM fact_order_items WHERE order_status <> 'canceled' AND order_status <> 'unavailable'
