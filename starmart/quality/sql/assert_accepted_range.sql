SELECT model_name, column_name, order_id, bad_value, if(bad_value < low, 'below', 'above') AS side
FROM (SELECT 'raw_order_items' AS model_name, 'price' AS column_name, order_id, price AS bad_value,
             0 AS low, NULL AS high
      FROM raw_order_items
      UNION ALL SELECT 'raw_order_payments', 'payment_value', order_id, payment_value, 0, NULL FROM raw_order_payments
      UNION ALL SELECT 'raw_order_reviews', 'review_score', order_id, review_score::INT, 1, 5 FROM raw_order_reviews
      UNION ALL SELECT 'fact_orders', 'order_value', order_id, order_value, 0, NULL FROM fact_orders)
WHERE bad_value < low OR bad_value > high
