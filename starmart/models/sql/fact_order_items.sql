SELECT md5(order_id || '-' || ifnull(order_item_id::TEXT, '_dbt_utils_surrogate_key_null_')) AS order_item_key,
       order_id, order_item_id, customer_key, product_key, seller_key,
       strftime(order_purchase_ts, '%Y%m%d')::INT AS order_purchase_date_key,
       order_status, price, freight_value, item_total_value
FROM int_order_items_enriched
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_sellers USING (seller_id)
