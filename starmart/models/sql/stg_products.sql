SELECT p.product_id,
       coalesce(p.product_category_name, 'unknown') AS product_category_name,
       coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
       nullif(p.product_weight_g, 0) AS product_weight_g,
       nullif(p.product_length_cm, 0) AS product_length_cm,
       nullif(p.product_height_cm, 0) AS product_height_cm,
       nullif(p.product_width_cm, 0) AS product_width_cm
FROM raw_products p
LEFT JOIN raw_product_category_name_translation t USING (product_category_name)
WHERE p.product_id IS NOT NULL
