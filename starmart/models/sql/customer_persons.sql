SELECT customer_key, customer_id, min(customer_unique_id) AS customer_unique_id
FROM dim_customers
WHERE customer_unique_id IS NOT NULL
GROUP BY ALL
