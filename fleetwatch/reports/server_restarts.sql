-- Intervals in which a server's wait counters restarted (the clock-like wait or most types fell).
WITH w AS (SELECT DISTINCT ON (server_name, collected_at, wait_type) * FROM wait_snapshots),
t AS (SELECT DISTINCT server_name, collected_at FROM w),
p AS (SELECT server_name, collected_at AS interval_end,
             lag(collected_at) OVER (PARTITION BY server_name ORDER BY collected_at) AS interval_start FROM t),
j AS (
  SELECT p.server_name, p.interval_start, p.interval_end, c.wait_type,
         c.waiting_tasks_count AS c1, c.wait_time_ms AS c2, c.signal_wait_time_ms AS c3,
         o.waiting_tasks_count AS o1, o.wait_time_ms AS o2, o.signal_wait_time_ms AS o3,
         o.wait_type IS NULL AS is_new
  FROM p JOIN w c ON c.server_name = p.server_name AND c.collected_at = p.interval_end
  LEFT JOIN w o ON o.server_name = p.server_name AND o.collected_at = p.interval_start AND o.wait_type = c.wait_type
  WHERE p.interval_start IS NOT NULL),
d AS (
SELECT server_name, interval_start, interval_end, wait_type,
       CASE WHEN is_new OR r THEN c1 ELSE c1 - o1 END AS waiting_tasks_delta,
       CASE WHEN is_new OR r THEN c2 ELSE c2 - o2 END AS wait_time_ms_delta,
       CASE WHEN is_new OR r THEN c3 ELSE c3 - o3 END AS signal_wait_time_ms_delta,
       is_new, r AS was_reset
FROM (SELECT *, (NOT is_new AND (c1 < o1 OR c2 < o2 OR c3 < o3)) AS r FROM j)
),
g AS (SELECT server_name, interval_start, interval_end, count(*) AS wait_types, count(*) FILTER (WHERE was_reset) AS reset_types,
             coalesce(bool_or(was_reset) FILTER (WHERE wait_type = 'SQLTRACE_INCREMENTAL_FLUSH_SLEEP'), false) AS clock_reset
      FROM d GROUP BY ALL),
f AS (SELECT DISTINCT ON (server_name) server_name, start_time FROM fleet_servers)
SELECT g.server_name, interval_start, interval_end, reset_types, wait_types, clock_reset,
       CASE WHEN f.start_time > interval_start AND f.start_time <= interval_end THEN f.start_time END AS reported_start_time
FROM g LEFT JOIN f USING (server_name)
WHERE clock_reset OR reset_types * 2 > wait_types
