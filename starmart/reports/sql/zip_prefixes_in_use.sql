SELECT zip_prefix,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT seller_id) AS seller_count,
       (zip_prefix IN (SELECT trim(geolocation_zip_code_prefix, ' ') FROM raw_geolocation)) IS TRUE AS has_geolocation
FROM (SELECT customer_zip_code_prefix AS zip_prefix, customer_id FROM dim_customers
      UNION ALL BY NAME
      SELECT seller_zip_code_prefix AS zip_prefix, seller_id FROM dim_sellers)
WHERE zip_prefix IS NOT NULL
GROUP BY zip_prefix
