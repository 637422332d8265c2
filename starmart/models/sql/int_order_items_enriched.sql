SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status, order_purchase_ts,
       price, freight_value, price + freight_value AS item_total_value, shipping_limit_ts
FROM stg_order_items
JOIN stg_orders USING (order_id)
