WITH start AS (
    SELECT count(*) AS n, min(order_purchase_timestamp) AS oldest,
           ifnull(max(order_purchase_timestamp), '1970-01-01') AS mark
    FROM load_orders_incremental
), whole AS (
    SELECT count(*) AS n, min(order_purchase_timestamp) AS oldest, max(order_purchase_timestamp) AS mark,
           (SELECT sum(failed_rows)::BIGINT FROM preload_check_report WHERE table_name = 'orders') AS rejected
    FROM raw_orders
), first_reload AS (
    SELECT 1 AS attempt, if(rejected = 0, 'success', 'failed') AS status, w.n AS rows_extracted,
           rejected AS rows_rejected,
           if(rejected = 0, w.n, s.n) AS landed_rows,
           if(rejected = 0, w.oldest, s.oldest) AS first_purchase_ts,
           if(rejected = 0, ifnull(w.mark, s.mark), s.mark) AS watermark
    FROM whole w POSITIONAL JOIN start s
)
SELECT * FROM first_reload
UNION ALL
SELECT 0, NULL, NULL, NULL, n, oldest, mark FROM start
UNION ALL
SELECT 2, 'success', count(*), 0, count(*), min(order_purchase_timestamp),
       ifnull(max(order_purchase_timestamp), (SELECT watermark FROM first_reload))
FROM order_outcomes WHERE outcome = 'landed'
