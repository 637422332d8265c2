SELECT calendar_date,
       count(order_id) AS open_orders,
       ifnull(sum(order_value), 0)::DECIMAL(22, 2) AS open_value,
       count(*) FILTER (calendar_date > order_estimated_delivery_ts::DATE) AS overdue_orders
FROM dim_date
LEFT JOIN sold_orders ON order_purchase_ts::DATE <= calendar_date
                     AND ifnull(order_delivered_customer_ts::DATE, 'infinity') > calendar_date
WHERE calendar_date < '2024-07-01'
GROUP BY calendar_date
