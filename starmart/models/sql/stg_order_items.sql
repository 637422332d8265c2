SELECT order_id,
       CAST(order_item_id AS INT) AS order_item_id,
       product_id,
       seller_id,
       shipping_limit_date AS shipping_limit_ts,
       CAST(round(price, 2) AS DECIMAL(12, 2)) AS price,
       CAST(round(freight_value, 2) AS DECIMAL(12, 2)) AS freight_value
FROM raw_order_items landed
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND landed.price >= 0
