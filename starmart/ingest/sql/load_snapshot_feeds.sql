WITH offered AS (
    SELECT 'products' AS feed_name, product_id AS entity_id, product_category_name AS label, product_weight_g,
           has_problem
    FROM product_snapshot
    UNION ALL
    SELECT 'sellers', max(as_text) FILTER (name = 'seller_id'), max(as_text) FILTER (name = 'seller_city'), NULL,
           bool_or(name IS NULL OR name NOT IN ('seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state'))
    FROM csv_cells WHERE feed_name = 'sellers' GROUP BY record_id
), accepted AS (
    SELECT feed_name FROM offered GROUP BY feed_name
    HAVING NOT bool_or(has_problem) AND count(DISTINCT entity_id) = count(*)
)
SELECT * EXCLUDE (has_problem), TIMESTAMP '2024-07-01 03:30:00' AS loaded_at
FROM offered SEMI JOIN accepted USING (feed_name)
UNION ALL
SELECT *
FROM (SELECT 'products' AS feed_name, product_id, product_category_name, product_weight_g, _loaded_at FROM raw_products
      UNION ALL SELECT 'sellers', seller_id, seller_city, NULL, _loaded_at FROM raw_sellers)
ANTI JOIN accepted USING (feed_name)
