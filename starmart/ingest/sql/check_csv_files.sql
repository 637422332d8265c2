WITH files AS (
    SELECT feed_name, file_name, count(*) AS records FROM csv_records GROUP BY ALL
), named AS (
    SELECT feed_name, file_name, name, count(as_text) AS filled, count(DISTINCT as_text) AS different,
           count(*) FILTER (as_text NOT IN (FROM order_statuses)) AS refused
    FROM csv_cells GROUP BY ALL
), gates(feed_name, kind, name) AS (
    VALUES ('orders', 'not_null', 'order_id'), ('orders', 'not_null', 'customer_id'),
           ('orders', 'not_null', 'order_purchase_timestamp'), ('orders', 'unique', 'order_id'),
           ('orders', 'accepted_values', 'order_status'),
           ('order_reviews', 'not_null', 'order_id'), ('order_reviews', 'unique', 'review_id'),
           ('products', 'not_null', 'product_id'), ('products', 'unique', 'product_id'),
           ('sellers', 'not_null', 'seller_id'), ('sellers', 'unique', 'seller_id')
), results AS (
    SELECT feed_name, file_name,
           kind || ':' || if(kind = 'unique' AND filled IS NULL, '[''' || name || ''']', name) AS check_name,
           CASE WHEN filled IS NULL THEN records
                WHEN kind = 'not_null' THEN records - filled
                WHEN kind = 'unique' THEN records - different - (filled < records)::INT
                ELSE refused END AS failed_rows,
           CASE WHEN filled IS NULL AND kind = 'unique' THEN 'missing columns [''' || name || ''']'
                WHEN filled IS NULL THEN 'column ' || name || ' missing'
                WHEN kind = 'not_null' THEN failed_rows || ' null values in ' || name
                WHEN kind = 'unique' THEN failed_rows || ' duplicate rows on [''' || name || ''']'
                ELSE failed_rows || ' rows with order_status outside ['''
                     || (SELECT string_agg(status, ''', ''' ORDER BY status) FROM order_statuses) || ''']'
           END AS details
    FROM files JOIN gates USING (feed_name) LEFT JOIN named USING (feed_name, file_name, name)
    UNION ALL
    SELECT feed_name, file_name, 'row_count_min', 0, records || ' rows loaded, expected >= 1'
    FROM files WHERE feed_name IN ('order_reviews', 'products', 'sellers')
)
SELECT feed_name, file_name, check_name, failed_rows = 0 AS passed, failed_rows, details,
       max(failed_rows) OVER (PARTITION BY feed_name, file_name) = 0 AS file_passed
FROM results
