SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY sum(price) DESC, product_id))::INT AS position,
       product_id, count(*) AS units, sum(price)::DECIMAL(22, 2) AS revenue, count(DISTINCT seller_key) AS seller_count
FROM sold_lines JOIN product_categories USING (product_key)
GROUP BY category, product_id
QUALIFY position <= 10
