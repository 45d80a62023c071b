-- Growth and shrink events of the default trace, each once.
WITH e AS (SELECT DISTINCT server_name, x.* FROM (SELECT server_name, unnest(trace_events) AS x FROM server_reports))
SELECT server_name, database_name, file_name, event_class,
       CASE event_class WHEN 92 THEN 'Data File Auto Grow' WHEN 93 THEN 'Log File Auto Grow'
                        WHEN 94 THEN 'Data File Auto Shrink' WHEN 95 THEN 'Log File Auto Shrink' END AS event_name,
       start_time, duration_us / 1000.0 AS duration_ms, integer_data / 128.0 * CASE WHEN event_class >= 94 THEN -1 ELSE 1 END AS change_mb
FROM e WHERE event_class BETWEEN 92 AND 95
