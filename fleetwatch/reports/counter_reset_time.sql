-- Per server: when wait statistics were last cleared, beside its start time and uptime.
WITH w AS (SELECT DISTINCT ON (server_name, collected_at, wait_type) * FROM wait_snapshots),
l AS (SELECT server_name, max(collected_at) AS collected_at FROM w GROUP BY 1),
c AS (SELECT w.server_name, w.wait_time_ms // 1000 AS s FROM w JOIN l USING (server_name, collected_at)
      WHERE wait_type = 'SQLTRACE_INCREMENTAL_FLUSH_SLEEP'),
f AS (SELECT DISTINCT ON (server_name) server_name, start_time FROM fleet_servers)
SELECT l.server_name, l.collected_at, l.collected_at - c.s * INTERVAL 1 SECOND AS cleared_at, f.start_time,
       CASE WHEN f.start_time IS NULL THEN NULL ELSE
         format('{}d {:02d}:{:02d}:{:02d}', e // 86400, (e // 3600) % 24, (e // 60) % 60, e % 60) END AS uptime_label
FROM l LEFT JOIN c USING (server_name) LEFT JOIN f USING (server_name),
     LATERAL (SELECT trunc(epoch(l.collected_at - f.start_time))::BIGINT AS e)
