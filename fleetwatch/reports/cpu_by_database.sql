-- CPU ms per user database in each server's latest statistics snapshot, ranked, with share.
WITH s AS (SELECT DISTINCT ON (server_name, collected_at, plan_handle, statement_start_offset, statement_end_offset) *
           FROM query_stat_snapshots),
l AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m WHERE database_id > 4 AND database_id <> 32767),
a AS (SELECT server_name, database_id, (sum(total_worker_time) // 1000)::BIGINT AS cpu_time_ms FROM l GROUP BY ALL),
r AS (SELECT *, sum(cpu_time_ms) OVER (PARTITION BY server_name) AS tot,
             row_number() OVER (PARTITION BY server_name ORDER BY cpu_time_ms DESC, database_id)::INT AS cpu_rank FROM a)
SELECT r.server_name, r.database_id, c.name AS database_name, cpu_time_ms, cpu_rank,
       CASE WHEN tot = 0 THEN NULL ELSE ((cpu_time_ms::HUGEINT * 100 * 200 + tot) // (2 * tot) / 100) END::DECIMAL(5,2) AS cpu_percent
FROM r LEFT JOIN (SELECT DISTINCT ON (server_name, database_id) * FROM db_catalog) c
  ON c.server_name = r.server_name AND c.database_id = r.database_id
