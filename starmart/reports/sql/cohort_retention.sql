WITH purchases AS (
    SELECT customer_unique_id AS person,
           strftime(min(order_purchase_ts) OVER same_person, '%Y%m')::INT AS cohort_month,
           date_diff('month', min(order_purchase_ts) OVER same_person, order_purchase_ts)::INT AS months_since
    FROM sold_orders JOIN customer_persons USING (customer_key)
    WHERE order_purchase_ts IS NOT NULL
    WINDOW same_person AS (PARTITION BY customer_unique_id)
)
SELECT *, active_persons / cohort_size AS retention
FROM (SELECT cohort_month, months_since, count(DISTINCT person) AS active_persons FROM purchases GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_month)
