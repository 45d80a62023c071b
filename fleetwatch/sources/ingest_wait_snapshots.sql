-- Distinct wait-snapshot rows without nulls or negative counters, with their collection date.
SELECT DISTINCT server_name, collected_at, wait_type, waiting_tasks_count, wait_time_ms, max_wait_time_ms,
       signal_wait_time_ms, CAST(collected_at AS DATE) AS collected_date
FROM wait_snapshots
WHERE server_name IS NOT NULL AND collected_at IS NOT NULL AND wait_type IS NOT NULL
  AND waiting_tasks_count >= 0 AND wait_time_ms >= 0 AND max_wait_time_ms >= 0 AND signal_wait_time_ms >= 0
