SELECT * FROM fact_orders WHERE order_status <> 'canceled' AND order_status <> 'unavailable'
