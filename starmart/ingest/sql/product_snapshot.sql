SELECT bool_or(name IS NULL
               OR NOT is_measure AND name NOT IN ('product_id', 'product_category_name', 'product_name_lenght',
                                                  'product_description_lenght', 'product_photos_qty')
               OR is_measure AND as_text IS NOT NULL AND as_number IS NULL) AS has_problem,
       max(as_text) FILTER (name = 'product_id') AS product_id,
       max(as_text) FILTER (name = 'product_category_name') AS product_category_name,
       max(as_text) FILTER (name = 'product_name_lenght') AS product_name_lenght,
       max(as_text) FILTER (name = 'product_description_lenght') AS product_description_lenght,
       max(as_text) FILTER (name = 'product_photos_qty') AS product_photos_qty,
       max(as_number) FILTER (name = 'product_weight_g') AS product_weight_g,
       max(as_number) FILTER (name = 'product_length_cm') AS product_length_cm,
       max(as_number) FILTER (name = 'product_height_cm') AS product_height_cm,
       max(as_number) FILTER (name = 'product_width_cm') AS product_width_cm
FROM (SELECT *, name IN ('product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm') AS is_measure
      FROM csv_cells WHERE feed_name = 'products')
GROUP BY record_id
