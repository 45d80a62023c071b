-- Sliding windows (10..240 minutes, slide 10) of engine CPU per server over record event time.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_name, record_id ORDER BY collected_at DESC) rn
                          FROM cpu_ring_buffer WHERE ring_buffer_type = 'RING_BUFFER_SCHEDULER_MONITOR') WHERE rn = 1),
p AS (SELECT server_name, record_id, collected_at - (ms_ticks - timestamp_ticks) * INTERVAL 1 MILLISECOND AS event_time,
             TRY_CAST(regexp_extract(record, '<ProcessUtilization>([^<]*)</ProcessUtilization>', 1) AS INT) AS sql_cpu,
             TRY_CAST(regexp_extract(record, '<SystemIdle>([^<]*)</SystemIdle>', 1) AS INT) AS system_idle
      FROM r WHERE record LIKE '%</Record>'),
k AS (SELECT *, date_diff('minute', TIMESTAMP '1970-01-01', event_time) // 10 AS slot FROM p
      WHERE sql_cpu IS NOT NULL AND system_idle IS NOT NULL),
w AS (SELECT k.*, len AS window_minutes, unnest(range(slot - len // 10 + 1, slot + 1)) AS start_slot
      FROM k, (SELECT unnest([10, 30, 60, 120, 240]) AS len))
SELECT server_name, window_minutes::INT AS window_minutes,
       TIMESTAMP '1970-01-01' + start_slot * 10 * INTERVAL 1 MINUTE AS window_start,
       TIMESTAMP '1970-01-01' + (start_slot * 10 + window_minutes) * INTERVAL 1 MINUTE AS window_end,
       count(*)::INT AS samples, (sum(sql_cpu) // count(*))::INT AS avg_sql_cpu, min(sql_cpu) AS min_sql_cpu,
       max(sql_cpu) AS max_sql_cpu
FROM w GROUP BY ALL
