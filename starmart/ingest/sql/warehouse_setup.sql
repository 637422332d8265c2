SELECT 'raw' AS namespace_name, table_name, row_count,
       if(table_name = 'orders', (SELECT ifnull(max(order_purchase_timestamp), '1970-01-01') FROM raw_orders), NULL)
       AS watermark
FROM landing_sizes
UNION ALL SELECT 'meta', 'load_audit_log', count(*), NULL FROM load_audit_log
UNION ALL SELECT 'meta', 'load_watermarks', 1, NULL
UNION ALL SELECT 'meta', 'data_quality_results', 0, NULL
