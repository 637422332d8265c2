SELECT zip_prefix, sum(copies)::BIGINT AS row_count, count(*) AS point_count,
       median(geolocation_lat::DOUBLE) AS latitude, median(geolocation_lng::DOUBLE) AS longitude
FROM (SELECT trim(geolocation_zip_code_prefix, ' ') AS zip_prefix, geolocation_lat, geolocation_lng, count(*) AS copies
      FROM raw_geolocation
      WHERE zip_prefix IS NOT NULL AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
      GROUP BY ALL)
GROUP BY zip_prefix
