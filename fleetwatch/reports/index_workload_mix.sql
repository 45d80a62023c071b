-- Per index of each server's latest sample: update and range-scan share of operations.
WITH s AS (SELECT DISTINCT ON (server_name, database_id, object_id, index_id, collected_at) * FROM index_snapshots),
l AS (SELECT s.*, coalesce(range_scan_count, 0) + coalesce(singleton_lookup_count, 0) + coalesce(leaf_insert_count, 0)
             + coalesce(leaf_update_count, 0) + coalesce(leaf_delete_count, 0) AS ops
      FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m)
SELECT server_name, database_id, object_id, index_id, table_name, index_name, ops,
       100.0 * coalesce(leaf_update_count, 0) / ops AS update_pct, 100.0 * coalesce(range_scan_count, 0) / ops AS scan_pct
FROM l WHERE ops <> 0
