WITH old_side AS (
    SELECT product_id, count(*) AS n, list_sort(list(DISTINCT p::TEXT)) AS versions,
           list_sort(list(DISTINCT product_category_name)) AS categories
    FROM (SELECT * EXCLUDE (_loaded_at) FROM raw_products) p GROUP BY product_id
), new_side AS (
    SELECT product_id, count(*) AS n, list_sort(list(DISTINCT p::TEXT)) AS versions,
           list_sort(list(DISTINCT product_category_name)) AS categories
    FROM (SELECT * EXCLUDE (has_problem) FROM product_snapshot WHERE NOT has_problem) p GROUP BY product_id
)
SELECT product_id,
       CASE WHEN o.n IS NULL THEN 'added' WHEN n.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       ifnull(o.n, 0) AS old_rows,
       ifnull(n.n, 0) AS new_rows,
       if(change = 'changed', o.categories IS DISTINCT FROM n.categories, NULL) AS category_changed
FROM old_side o FULL JOIN new_side n USING (product_id)
WHERE product_id IS NOT NULL AND o.versions IS DISTINCT FROM n.versions
