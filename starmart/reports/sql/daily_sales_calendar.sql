SELECT *,
       (sum(revenue) OVER (ORDER BY calendar_date RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(22, 2) AS revenue_7d,
       (sum(revenue) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date))::DECIMAL(22, 2) AS revenue_ytd
FROM (SELECT calendar_date, is_weekend, count(order_id) AS order_count,
             ifnull(sum(order_value), 0)::DECIMAL(22, 2) AS revenue
      FROM dim_date LEFT JOIN sold_orders ON order_purchase_date_key = date_key
      GROUP BY ALL)
