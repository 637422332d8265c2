WITH buyers AS (SELECT customer_id FROM raw_customers
                QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
                        AND customer_id || customer_unique_id || customer_state IS NOT NULL),
     goods AS (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
     lines AS (SELECT order_id, count(*) AS lines, sum(round(price, 2) + round(freight_value, 2)) AS billed,
                      bool_or(product_id NOT IN (FROM goods)) AS unknown_product,
                      count(DISTINCT [trim(order_item_id)::INT]) < count(*) AS repeated_line
               FROM (FROM raw_order_items QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1)
               WHERE product_id IS NOT NULL AND price >= 0 GROUP BY order_id),
     payments AS (SELECT order_id, count(*) AS payments, sum(round(payment_value, 2)) AS paid,
                         bool_or(lower(trim(payment_type))
                                 NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) AS bad_type,
                         count(DISTINCT [trim(payment_sequential)::INT]) < count(*) AS repeated_payment
                  FROM (FROM raw_order_payments QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1)
                  WHERE payment_value >= 0 GROUP BY order_id),
     reviews AS (SELECT order_id, count(*) AS reviews
                 FROM (FROM raw_order_reviews QUALIFY count(*) OVER (PARTITION BY review_id) = 1)
                 WHERE review_id IS NOT NULL AND trim(review_score)::INT BETWEEN 1 AND 5 GROUP BY order_id),
     judged AS (SELECT order_id, lines, payments, reviews, coalesce(billed, 0)::DECIMAL(22, 2) AS order_value,
                       CASE WHEN customer_id NOT IN (FROM buyers) THEN 'no_customer'
                            WHEN unknown_product THEN 'unknown_product'
                            WHEN repeated_line OR repeated_payment THEN 'repeated_number'
                            WHEN bad_type THEN 'bad_payment_type'
                            WHEN order_value < 0 THEN 'negative_value'
                            WHEN order_status NOT IN ('canceled', 'unavailable')
                                 AND abs(order_value - coalesce(paid, 0)) > 1 THEN 'unbalanced'
                            ELSE 'certified' END AS verdict
                FROM order_outcomes LEFT JOIN lines USING (order_id) LEFT JOIN payments USING (order_id)
                     LEFT JOIN reviews USING (order_id)
                WHERE outcome = 'landed')
SELECT order_id, verdict AS outcome, order_value,
       (verdict = 'certified')::BIGINT AS order_rows,
       order_rows * coalesce(lines, 0) AS line_rows,
       order_rows * coalesce(payments, 0) AS payment_rows,
       order_rows * coalesce(reviews, 0) AS review_rows
FROM judged
