SELECT row_number() OVER (ORDER BY run_finished_at DESC NULLS FIRST, id) AS position,
       source_table, rows_loaded, status, run_finished_at
FROM load_audit_log
WHERE run_started_at > '2024-07-01 02:30:00'
