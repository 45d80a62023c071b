-- Integer average, minimum and maximum engine CPU over each server's newest 10..240 records.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_name, record_id ORDER BY collected_at DESC) rn
                          FROM cpu_ring_buffer WHERE ring_buffer_type = 'RING_BUFFER_SCHEDULER_MONITOR') WHERE rn = 1),
p AS (SELECT server_name, record_id, collected_at - (ms_ticks - timestamp_ticks) * INTERVAL 1 MILLISECOND AS event_time,
             TRY_CAST(regexp_extract(record, '<ProcessUtilization>([^<]*)</ProcessUtilization>', 1) AS INT) AS sql_cpu,
             TRY_CAST(regexp_extract(record, '<SystemIdle>([^<]*)</SystemIdle>', 1) AS INT) AS system_idle
      FROM r WHERE record LIKE '%</Record>'),
k AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY event_time DESC, record_id DESC) AS pos
      FROM p WHERE sql_cpu IS NOT NULL AND system_idle IS NOT NULL),
s AS (SELECT unnest([10, 30, 60, 120, 240]) AS window_size)
SELECT server_name, window_size::INT AS window_size, count(*)::INT AS samples, (sum(sql_cpu) // count(*))::INT AS avg_sql_cpu,
       min(sql_cpu) AS min_sql_cpu, max(sql_cpu) AS max_sql_cpu
FROM k JOIN s ON k.pos <= s.window_size GROUP BY ALL
