SELECT md5(product_id) AS product_key, * FROM stg_products
