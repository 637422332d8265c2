SELECT (floor(km / 250) * 250)::INT AS band_km,
       count(*) AS line_count,
       sum(freight)::DECIMAL(22, 2) AS freight_value,
       sum(price)::DECIMAL(22, 2) AS merchandise_value,
       avg(freight)::DOUBLE AS mean_freight,
       avg(km) AS mean_km
FROM (SELECT freight_value AS freight, price,
             sin(radians(b.latitude - a.latitude) / 2) ^ 2
             + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ^ 2 AS h,
             2 * 6371 * atan2(sqrt(h), sqrt(abs(1 - h))) AS km
      FROM int_order_items_enriched
      LEFT JOIN (SELECT seller_id, min(seller_zip_code_prefix) AS origin FROM dim_sellers GROUP BY ALL)
                USING (seller_id)
      LEFT JOIN (SELECT customer_id, min(customer_zip_code_prefix) AS destination FROM dim_customers GROUP BY ALL)
                USING (customer_id)
      LEFT JOIN zip_centres a ON a.zip_prefix = origin
      LEFT JOIN zip_centres b ON b.zip_prefix = destination
      WHERE freight_value >= 0)
GROUP BY ALL
