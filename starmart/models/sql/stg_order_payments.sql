SELECT order_id,
       CAST(payment_sequential AS INT) AS payment_sequential,
       lower(trim(payment_type, ' ')) AS payment_type,
       payment_installments,
       CAST(round(payment_value, 2) AS DECIMAL(12, 2)) AS payment_value
FROM raw_order_payments landed
WHERE order_id IS NOT NULL AND landed.payment_value >= 0
