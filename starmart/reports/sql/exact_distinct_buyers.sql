SELECT purchase_month, state AS customer_state, count(*) AS row_count, count(DISTINCT customer_unique_id) AS buyers
FROM (SELECT strftime(order_purchase_ts, '%Y%m')::INT AS purchase_month,
             ifnull(customer_state, 'unknown') AS state,
             customer_unique_id
      FROM stg_orders JOIN dim_customers USING (customer_id)
      WHERE order_purchase_ts IS NOT NULL AND customer_unique_id IS NOT NULL)
GROUP BY CUBE (purchase_month, state)
HAVING row_count > 0
