SELECT product_key, product_id, min(product_category_name_english) AS category FROM dim_products GROUP BY ALL
