SELECT order_id, order_value, payment_value, abs(payment_value - order_value)::DECIMAL(22, 2) AS diff
FROM sold_orders
WHERE diff > 1
