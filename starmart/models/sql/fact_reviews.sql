SELECT md5(ifnull(review_id, '_dbt_utils_surrogate_key_null_')) AS review_key,
       review_id, order_id, customer_key,
       strftime(order_purchase_ts, '%Y%m%d')::INT AS order_purchase_date_key,
       review_score,
       review_comment_message IS NOT NULL AS has_comment,
       review_creation_ts, review_answer_ts,
       (epoch_us(review_answer_ts) - epoch_us(review_creation_ts)) / 3600e6 AS response_time_hours
FROM stg_order_reviews
LEFT JOIN stg_orders USING (order_id)
LEFT JOIN dim_customers USING (customer_id)
