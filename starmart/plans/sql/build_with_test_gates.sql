WITH lineage(model_name, ancestors) AS (
    VALUES ('dim_customers', ['stg_customers']), ('dim_sellers', ['stg_sellers']), ('dim_products', ['stg_products']),
           ('int_order_items_enriched', ['stg_order_items', 'stg_orders']),
           ('fact_order_items', ['stg_order_items', 'stg_orders', 'stg_customers', 'stg_sellers', 'stg_products']),
           ('fact_payments', ['stg_order_payments', 'stg_orders', 'stg_customers']),
           ('fact_reviews', ['stg_order_reviews', 'stg_orders', 'stg_customers']),
           ('fact_orders', ['stg_order_items', 'stg_order_payments', 'stg_order_reviews', 'stg_orders',
                            'stg_customers'])
), blocked AS (
    -- A dimension fails only if its staging model does, so the staging assertions decide alone.
    SELECT l.model_name
    FROM (SELECT *, unnest(ancestors) AS ancestor FROM lineage) l
    JOIN staging_assertion_results r ON r.model_name = l.ancestor
    WHERE NOT passed AND (test_name <> 'relationships' OR 'stg_' || replace(column_name, '_id', 's') IN ancestors)
), built AS (
    SELECT model_name, row_count, count(passed)::INT AS assertions_run,
           (count(*) FILTER (NOT passed))::INT AS assertions_failed
    FROM build_star_schema
    ANTI JOIN blocked USING (model_name)
    LEFT JOIN (FROM staging_assertion_results UNION ALL FROM mart_assertion_results) USING (model_name)
    GROUP BY ALL
)
SELECT model_name, if(assertions_failed = 0, 'passed', 'failed') AS status, row_count, assertions_run, assertions_failed
FROM built
UNION
SELECT model_name, 'skipped', NULL, NULL, NULL FROM blocked
