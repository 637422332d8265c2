SELECT purchase_month, payment_type,
       count(*) AS payment_count,
       count(DISTINCT order_id) AS order_count,
       sum(payment_value)::DECIMAL(22, 2) AS paid_value,
       paid_value::DOUBLE / nullif(sum(paid_value) OVER (PARTITION BY purchase_month), 0) AS value_share,
       avg(payment_installments) AS avg_installments,
       count(DISTINCT order_id) FILTER (kinds > 1) AS mixed_orders
FROM (SELECT *, order_purchase_date_key // 100 AS purchase_month,
             count(DISTINCT payment_type) OVER (PARTITION BY order_id) AS kinds
      FROM fact_payments)
GROUP BY purchase_month, payment_type
