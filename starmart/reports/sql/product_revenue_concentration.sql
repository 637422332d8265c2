SELECT * EXCLUDE (total),
       cumulative_revenue::DOUBLE / nullif(total, 0) AS cumulative_share,
       CASE WHEN cumulative_revenue - revenue < 0.80 * total THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT product_key, row_number() OVER falling AS position, revenue,
             (sum(revenue) OVER falling)::DECIMAL(22, 2) AS cumulative_revenue,
             (sum(revenue) OVER ())::DECIMAL(22, 2) AS total
      FROM (SELECT product_key, sum(price)::DECIMAL(22, 2) AS revenue
            FROM sold_lines WHERE product_key IS NOT NULL GROUP BY ALL)
      WINDOW falling AS (ORDER BY revenue DESC, product_key))
