SELECT purchase_month, stage,
       count(*) AS order_count,
       count(*) FILTER (took >= 0) AS completed_count,
       count(*) FILTER (took < 0) AS negative_count,
       avg(took) FILTER (took >= 0) AS mean_hours,
       quantile_cont(took, 0.5) FILTER (took >= 0) AS median_hours,
       quantile_cont(took, 0.95) FILTER (took >= 0) AS p95_hours
FROM (SELECT strftime(order_purchase_ts, '%Y%m')::INT AS purchase_month,
             unnest(['approval', 'handling', 'transit']) AS stage,
             (epoch_us(unnest([order_approved_ts, order_delivered_carrier_ts, order_delivered_customer_ts]))
              - epoch_us(unnest([order_purchase_ts, order_approved_ts, order_delivered_carrier_ts]))) / 3600e6 AS took
      FROM stg_orders WHERE order_purchase_ts IS NOT NULL)
GROUP BY ALL
