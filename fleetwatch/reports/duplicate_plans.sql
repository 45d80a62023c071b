-- Statements whose query hash has several entries in the latest statistics snapshot.
WITH s AS (SELECT DISTINCT ON (server_name, collected_at, plan_handle, statement_start_offset, statement_end_offset) *
           FROM query_stat_snapshots),
l AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m),
h AS (SELECT server_name, query_hash, count(*) AS plan_count, count(DISTINCT query_plan_hash) AS distinct_plan_count
      FROM l GROUP BY ALL HAVING count(*) > 1),
p AS (SELECT server_name, plan_handle, arg_max_null(query_plan, collected_at) AS query_plan FROM plan_cache GROUP BY ALL)
SELECT l.server_name, l.query_hash, l.plan_handle, statement_start_offset, plan_count, distinct_plan_count, batch_text, p.query_plan
FROM l JOIN h ON h.server_name = l.server_name AND h.query_hash = l.query_hash
LEFT JOIN p ON p.server_name = l.server_name AND p.plan_handle = l.plan_handle
