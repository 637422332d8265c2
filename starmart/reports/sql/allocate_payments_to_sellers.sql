WITH receipts AS (SELECT order_id, payment_type, (sum(payment_value) * 100)::HUGEINT AS paid
                  FROM stg_order_payments GROUP BY ALL),
     bills AS (SELECT order_id, seller_id, sum(price::DECIMAL(22, 2) + coalesce(freight_value, 0)) AS charged
               FROM stg_order_items GROUP BY ALL),
     billed AS (SELECT *, greatest(coalesce(charged, 0), 0)::DECIMAL(22, 2) AS billed_value
                FROM receipts LEFT JOIN bills USING (order_id)),
     weighted AS (SELECT *, if(max(billed_value) OVER (PARTITION BY order_id) > 0, billed_value * 100, 1)::HUGEINT AS weight
                  FROM billed),
     shares AS (SELECT *, sum(weight) OVER (PARTITION BY order_id, payment_type) AS total FROM weighted)
SELECT order_id, payment_type, seller_id, billed_value,
       ((paid * weight // total
         + (row_number() OVER (receipt ORDER BY paid * weight % total DESC, seller_id NULLS LAST)
            <= paid - sum(paid * weight // total) OVER receipt)::INT)::DECIMAL(24) * 0.01)::DECIMAL(22, 2) AS paid_value
FROM shares
WINDOW receipt AS (PARTITION BY order_id, payment_type)
