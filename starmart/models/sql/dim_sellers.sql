SELECT md5(seller_id) AS seller_key, * FROM stg_sellers
