-- Per server and query hash: distinct plans, executions and plan MB (latest snapshots, joined).
WITH s AS (SELECT DISTINCT ON (server_name, collected_at, plan_handle, statement_start_offset, statement_end_offset) *
           FROM query_stat_snapshots),
ls AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
       ON s.server_name = x.server_name AND s.collected_at = x.m),
p AS (SELECT DISTINCT ON (server_name, collected_at, plan_handle) * FROM plan_cache),
lp AS (SELECT p.* FROM p JOIN (SELECT server_name, max(collected_at) m FROM p GROUP BY 1) x
       ON p.server_name = x.server_name AND p.collected_at = x.m),
j AS (SELECT ls.*, lp.size_in_bytes FROM ls JOIN lp ON ls.server_name = lp.server_name AND ls.plan_handle = lp.plan_handle)
SELECT server_name, query_hash, count(DISTINCT query_plan_hash) AS distinct_plans, sum(execution_count)::BIGINT AS execution_total,
       ((sum(size_in_bytes)::HUGEINT * 2000000 + 1048576) // 2097152 / 1000000)::DECIMAL(24,6) AS total_mb
FROM j GROUP BY ALL
