SELECT model_name,
       CASE model_name[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts' END AS layer,
       if(layer = 'marts', 'table', 'view') AS materialized,
       row_count, distinct_keys, amount::DECIMAL(22, 2) AS amount
FROM (SELECT 'stg_order_items' AS model_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys,
             sum(price) AS amount FROM stg_order_items
      UNION ALL SELECT 'stg_customers', count(*), count(DISTINCT customer_id), NULL FROM stg_customers
      UNION ALL SELECT 'stg_sellers', count(*), count(DISTINCT seller_id), NULL FROM stg_sellers
      UNION ALL SELECT 'stg_products', count(*), count(DISTINCT product_id), NULL FROM stg_products
      UNION ALL SELECT 'stg_orders', count(*), count(DISTINCT order_id), NULL FROM stg_orders
      UNION ALL SELECT 'stg_order_payments', count(*), count(DISTINCT order_id), sum(payment_value)
                FROM stg_order_payments
      UNION ALL SELECT 'stg_order_reviews', count(*), count(DISTINCT review_id), NULL FROM stg_order_reviews
      UNION ALL SELECT 'int_order_items_enriched', count(*), count(DISTINCT order_id), sum(item_total_value)
                FROM int_order_items_enriched
      UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_key), NULL FROM dim_date
      UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_key), NULL FROM dim_customers
      UNION ALL SELECT 'dim_sellers', count(*), count(DISTINCT seller_key), NULL FROM dim_sellers
      UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_key), NULL FROM dim_products
      UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT order_key), sum(order_value) FROM fact_orders
      UNION ALL SELECT 'fact_order_items', count(*), count(DISTINCT order_item_key), sum(item_total_value)
                FROM fact_order_items
      UNION ALL SELECT 'fact_payments', count(*), count(DISTINCT payment_key), sum(payment_value) FROM fact_payments
      UNION ALL SELECT 'fact_reviews', count(*), count(DISTINCT review_key), NULL FROM fact_reviews)
