SELECT person, product_id, min(order_purchase_ts) AS first_bought
FROM int_order_items_enriched
JOIN (SELECT customer_id, min(customer_unique_id) AS person FROM dim_customers GROUP BY ALL) USING (customer_id)
WHERE person IS NOT NULL AND order_purchase_ts IS NOT NULL
GROUP BY ALL
