SELECT order_id,
       ifnull(line_rows, 0) AS line_count,
       ifnull(payment_rows, 0) AS payment_count,
       ifnull(owed, 0)::DECIMAL(22, 2) AS order_value,
       ifnull(paid, 0)::DECIMAL(22, 2) AS payment_value,
       CASE WHEN order_value > payment_value + 1 THEN 'underpaid'
            WHEN payment_value > order_value + 1 THEN 'overpaid' ELSE 'settled' END AS balance
FROM (SELECT order_id, count(*) AS line_rows, sum(price + freight_value) AS owed FROM stg_order_items GROUP BY ALL)
FULL JOIN (SELECT order_id, count(*) AS payment_rows, sum(payment_value) AS paid FROM stg_order_payments GROUP BY ALL)
USING (order_id)
