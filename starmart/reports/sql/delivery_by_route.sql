SELECT seller_state, customer_state,
       count(*) AS shipment_count,
       avg(delivery_days) AS mean_days,
       list_sort(list(delivery_days))[(9 * count(*) + 9) // 10] AS p90_days,
       avg(was_late::INT) AS late_share
FROM (SELECT DISTINCT order_id, seller_id, seller_state, customer_state, delivery_days, was_late
      FROM stg_order_items
      JOIN stg_orders USING (order_id)
      LEFT JOIN dim_sellers USING (seller_id)
      LEFT JOIN dim_customers USING (customer_id)
      WHERE delivery_days IS NOT NULL)
GROUP BY seller_state, customer_state
