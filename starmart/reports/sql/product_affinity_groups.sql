WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM products_bought_together WHERE pair_orders >= 3
), reached(product_id, origin) AS (
    SELECT product_id, product_id FROM links GROUP BY product_id HAVING product_id < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE neighbour > origin
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, link_count
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS link_count FROM links GROUP BY ALL) USING (product_id)
