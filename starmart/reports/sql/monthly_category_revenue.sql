WITH cells AS (
    SELECT order_purchase_date_key // 100 AS purchase_month, ifnull(category, 'unknown') AS category,
           count(*) AS line_count, count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(22, 2) AS revenue
    FROM sold_lines LEFT JOIN product_categories USING (product_key)
    WHERE order_purchase_date_key IS NOT NULL
    GROUP BY 1, 2
)
SELECT c.*,
       c.revenue::DOUBLE / nullif(sum(c.revenue) OVER (PARTITION BY c.purchase_month), 0) AS revenue_share,
       (c.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0) AS growth
FROM cells c
LEFT JOIN cells p
       ON p.category = c.category AND p.purchase_month = c.purchase_month - if(c.purchase_month % 100 = 1, 89, 1)
