SELECT seller_id,
       count(*) AS row_count,
       count(*) FILTER (no_id) AS missing_ids,
       count(*) FILTER (bad_price) AS bad_prices,
       count(*) FILTER (unlisted) AS unknown_products,
       count(*) FILTER (no_id OR bad_price OR unlisted) AS bad_rows,
       bad_rows / row_count AS bad_share
FROM (SELECT seller_id, order_id || product_id IS NULL AS no_id, (price >= 0) IS NOT TRUE AS bad_price,
             product_id IS NOT NULL AND NOT EXISTS (FROM raw_products p WHERE p.product_id = i.product_id) AS unlisted
      FROM raw_order_items i)
GROUP BY seller_id
