SELECT ifnull(name, 'unknown') AS category, order_purchase_ts::DATE AS calendar_date, count(*) AS units
FROM int_order_items_enriched
LEFT JOIN (SELECT product_id, min(product_category_name_english) AS name FROM dim_products GROUP BY ALL)
     USING (product_id)
WHERE order_purchase_ts >= TIMESTAMP '2023-01-01'
GROUP BY ALL
