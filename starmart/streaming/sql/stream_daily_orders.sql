SELECT purchase_date, status AS order_status, count(*) AS order_count,
       count(*) FILTER (received - purchase_date > 2) AS late_arrivals
FROM (SELECT order_purchase_timestamp::DATE AS purchase_date, lower(trim(order_status, ' ')) AS status, order_id,
             min(_loaded_at)::DATE AS received
      FROM raw_orders
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
