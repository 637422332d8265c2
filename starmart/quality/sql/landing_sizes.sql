SELECT 'orders' AS table_name, count(*) AS row_count, max(_loaded_at) AS max_loaded_at FROM raw_orders
UNION ALL SELECT 'customers', count(*), max(_loaded_at) FROM raw_customers
UNION ALL SELECT 'sellers', count(*), max(_loaded_at) FROM raw_sellers
UNION ALL SELECT 'products', count(*), max(_loaded_at) FROM raw_products
UNION ALL SELECT 'product_category_name_translation', count(*), max(_loaded_at)
          FROM raw_product_category_name_translation
UNION ALL SELECT 'geolocation', count(*), max(_loaded_at) FROM raw_geolocation
UNION ALL SELECT 'order_items', count(*), max(_loaded_at) FROM raw_order_items
UNION ALL SELECT 'order_payments', count(*), max(_loaded_at) FROM raw_order_payments
UNION ALL SELECT 'order_reviews', count(*), max(_loaded_at) FROM raw_order_reviews
