WITH sightings AS (
    SELECT order_id, extract_date, max(lower(trim(order_status, ' '))) AS status
    FROM order_extracts WHERE order_id IS NOT NULL GROUP BY ALL
), ends AS (
    SELECT s.order_id, s.status, s.extract_date, min(later.extract_date) AS valid_to
    FROM sightings s
    LEFT JOIN sightings later
           ON later.order_id = s.order_id AND later.extract_date > s.extract_date
          AND later.status IS DISTINCT FROM s.status
    GROUP BY ALL
)
SELECT order_id, status AS order_status, min(extract_date) AS valid_from, valid_to FROM ends GROUP BY ALL
