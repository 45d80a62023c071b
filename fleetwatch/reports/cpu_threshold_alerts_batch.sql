-- CPU alert windows: 300-second windows whose latest record has a load (100 - idle) above 60.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_name, record_id ORDER BY collected_at DESC) rn
                          FROM cpu_ring_buffer WHERE ring_buffer_type = 'RING_BUFFER_SCHEDULER_MONITOR') WHERE rn = 1),
p AS (SELECT server_name, record_id, collected_at - (ms_ticks - timestamp_ticks) * INTERVAL 1 MILLISECOND AS event_time,
             TRY_CAST(regexp_extract(record, '<ProcessUtilization>([^<]*)</ProcessUtilization>', 1) AS INT) AS sql_cpu,
             TRY_CAST(regexp_extract(record, '<SystemIdle>([^<]*)</SystemIdle>', 1) AS INT) AS system_idle
      FROM r WHERE record LIKE '%</Record>'),
k AS (SELECT server_name, record_id, event_time, 100 - system_idle AS load,
             time_bucket(INTERVAL 300 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start
      FROM p WHERE sql_cpu IS NOT NULL AND system_idle IS NOT NULL),
a AS (SELECT server_name, window_start, arg_max(load, (event_time, record_id)) AS last_load, max(load) AS max_load,
             count(*)::INT AS samples FROM k GROUP BY ALL)
SELECT server_name, window_start, window_start + INTERVAL 300 SECOND AS window_end, last_load::INT AS last_load,
       max_load::INT AS max_load, samples
FROM a WHERE last_load > 60
