SELECT source_table,
       strftime(run_started_at, '%Y%m')::INT AS run_month,
       count(*) AS run_count,
       count(*) FILTER (status = 'failed') AS failed_runs,
       count(*) - count(run_finished_at) AS unfinished_runs,
       ifnull(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
       ifnull(sum(rows_rejected), 0)::BIGINT AS rows_rejected,
       avg((epoch_us(run_finished_at) - epoch_us(run_started_at)) / 1e6) AS mean_seconds,
       count(*) FILTER (status = 'success' AND run_started_at > previous + INTERVAL 26 HOUR) AS stale_spells
FROM (SELECT *, lag(run_started_at) OVER (PARTITION BY source_table, status ORDER BY run_started_at, id) AS previous
      FROM load_audit_log)
GROUP BY ALL
