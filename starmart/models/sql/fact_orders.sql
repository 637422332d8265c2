SELECT md5(order_id) AS order_key,
       order_id,
       customer_key,
       order_status,
       strftime(order_purchase_ts, '%Y%m%d')::INT AS order_purchase_date_key,
       o.* EXCLUDE (order_id, customer_id, order_status),
       ifnull(line_rows, 0) AS item_count,
       ifnull(prices, 0)::DECIMAL(22, 2) AS merchandise_value,
       ifnull(freight, 0)::DECIMAL(22, 2) AS freight_value,
       ifnull(line_totals, 0)::DECIMAL(22, 2) AS order_value,
       ifnull(paid, 0)::DECIMAL(22, 2) AS payment_value,
       ifnull(payment_rows, 0) AS payment_count,
       score AS avg_review_score
FROM stg_orders o
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN (SELECT order_id, count(*) AS line_rows, sum(price) AS prices, sum(freight_value) AS freight,
                  sum(item_total_value) AS line_totals
           FROM int_order_items_enriched GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS payment_rows, sum(payment_value) AS paid
           FROM stg_order_payments GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM stg_order_reviews GROUP BY ALL) USING (order_id)
