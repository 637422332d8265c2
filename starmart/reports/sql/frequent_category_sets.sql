WITH RECURSIVE entries AS (
    SELECT DISTINCT order_id, category
    FROM stg_order_items JOIN product_categories USING (product_id) WHERE category <> 'unknown'
), total AS (
    SELECT count(DISTINCT order_id) FROM entries
), held(order_id, categories, set_size, greatest_category) AS (
    SELECT DISTINCT order_id, NULL::TEXT, 0, NULL::TEXT FROM entries
    UNION ALL
    SELECT order_id, concat_ws('|', categories, category), set_size + 1, category
    FROM held JOIN entries USING (order_id)
    WHERE set_size = 0 OR category > greatest_category
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(5, (FROM total) / 500)
)
SELECT categories, set_size, count(*) AS basket_count, count(*) / (FROM total) AS support
FROM held WHERE set_size > 0
GROUP BY categories, set_size
