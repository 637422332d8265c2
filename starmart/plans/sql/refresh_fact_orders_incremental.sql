SELECT order_key, order_id, customer_key, order_status, order_purchase_date_key, item_count, order_value,
       payment_value, avg_review_score,
       (order_id IN (SELECT order_id FROM raw_orders WHERE _loaded_at >= '2024-06-01'
                     UNION
                     SELECT order_id FROM raw_order_reviews
                     WHERE review_creation_date >= '2024-06-01' OR review_creation_date IS NULL)) IS TRUE AS refreshed
FROM fact_orders
