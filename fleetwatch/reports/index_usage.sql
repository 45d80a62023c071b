-- Per index of each server's latest index sample: usage counters and reads per write.
WITH s AS (SELECT DISTINCT ON (server_name, database_id, object_id, index_id, collected_at) * FROM index_snapshots),
l AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m)
SELECT server_name, database_id, object_id, index_id, schema_name, table_name, index_name, user_seeks, user_scans,
       user_lookups, user_updates, user_seeks + user_scans + user_lookups AS total_reads,
       CASE WHEN user_updates = 0 THEN NULL ELSE (user_seeks + user_scans + user_lookups)::DOUBLE / user_updates END AS reads_per_write
FROM l
