SELECT order_id,
       first(status ORDER BY extract_date DESC, status DESC NULLS LAST) AS order_status,
       min(extract_date) AS first_seen,
       max(extract_date) AS last_seen,
       count(*) AS row_count,
       count(DISTINCT status) AS status_count
FROM (SELECT *, lower(trim(order_status, ' ')) AS status FROM order_extracts WHERE order_id IS NOT NULL)
GROUP BY order_id
