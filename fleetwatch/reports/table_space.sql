-- Per table in each server's latest index sample: base rows and total, used and unused MB.
WITH s AS (SELECT DISTINCT ON (server_name, database_id, object_id, index_id, collected_at) * FROM index_snapshots),
l AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m),
a AS (SELECT server_name, database_id, object_id, arg_min(schema_name, index_id) AS schema_name,
             arg_min(table_name, index_id) AS table_name, arg_min(row_count, index_id) FILTER (WHERE index_id <= 1) AS row_count,
             count(*)::INT AS index_count, sum(total_pages) AS t, sum(used_pages) AS u FROM l GROUP BY ALL)
SELECT server_name, database_id, object_id, schema_name, table_name, row_count, index_count,
       ((t::HUGEINT * 8 * 200 + 1024) // 2048 / 100)::DECIMAL(20,2) AS total_mb,
       ((u::HUGEINT * 8 * 200 + 1024) // 2048 / 100)::DECIMAL(20,2) AS used_mb,
       (((t::HUGEINT * 8 * 200 + 1024) // 2048 / 100)::DECIMAL(20,2) - ((u::HUGEINT * 8 * 200 + 1024) // 2048 / 100)::DECIMAL(20,2))::DECIMAL(20,2) AS unused_mb
FROM a
