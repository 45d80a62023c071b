-- Per index statistic of each server's latest index sample: age, share modified, refresh point.
WITH s AS (SELECT DISTINCT ON (server_name, database_id, object_id, index_id, collected_at) * FROM index_snapshots),
l AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m)
SELECT server_name, database_id, object_id, index_id, table_name, row_count, modification_counter, stats_last_updated,
       date_diff('day', stats_last_updated, TIMESTAMP '2026-12-01 00:00:00')::INT AS age_days,
       CASE WHEN row_count = 0 THEN NULL ELSE 100.0 * modification_counter / row_count END AS pct_modified,
       CASE WHEN row_count < 500 THEN 500.0 ELSE row_count * 0.20 + 500 END::DOUBLE AS refresh_at,
       modification_counter >= CASE WHEN row_count < 500 THEN 500.0 ELSE row_count * 0.20 + 500 END AS needs_refresh
FROM l
