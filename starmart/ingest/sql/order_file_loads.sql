WITH RECURSIVE files AS (
    SELECT extract_date, count(*) AS rows_in_file, row_number() OVER (ORDER BY extract_date) AS number
    FROM order_extracts GROUP BY extract_date
), loads(number, watermark, rows_extracted, rows_rejected, watermark_after) AS (
    SELECT 0::BIGINT, NULL::TIMESTAMP, 0::BIGINT, 0::BIGINT, TIMESTAMP '1970-01-01'
    UNION ALL
    SELECT number, mark, extracted, rejected, if(rejected = 0, ifnull(newest, mark), mark)
    FROM (SELECT f.number, l.watermark_after AS mark, max(e.order_purchase_timestamp) AS newest,
                 count(e.extract_date) AS extracted,
                 3 * extracted - count(e.order_id) - count(e.customer_id)
                 - count(DISTINCT [e.order_id]) FILTER (e.extract_date IS NOT NULL)
                 + count(e.order_status) - count(s.status) AS rejected
          FROM loads l
          JOIN files f ON f.number = l.number + 1
          LEFT JOIN order_extracts e
                 ON e.extract_date = f.extract_date AND e.order_purchase_timestamp > l.watermark_after
          LEFT JOIN order_statuses s ON s.status = e.order_status
          GROUP BY f.number, l.watermark_after)
)
SELECT * FROM files JOIN loads USING (number)
