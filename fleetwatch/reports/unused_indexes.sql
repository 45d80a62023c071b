-- Nonclustered indexes of the latest sample that were updated but never read.
WITH s AS (SELECT DISTINCT ON (server_name, database_id, object_id, index_id, collected_at) * FROM index_snapshots),
l AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m)
SELECT server_name, database_id, object_id, index_id, schema_name, table_name, index_name, user_updates, used_pages,
       used_pages * 8 / 1024.0 AS used_mb
FROM l WHERE index_id > 1 AND type_desc = 'NONCLUSTERED' AND user_seeks + user_scans + user_lookups = 0 AND user_updates > 0
