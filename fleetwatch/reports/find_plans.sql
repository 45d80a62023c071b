-- Latest cached plans whose batch text matches '%Invoice%' ignoring case.
WITH p AS (SELECT DISTINCT ON (server_name, collected_at, plan_handle) * FROM plan_cache),
lp AS (SELECT p.* FROM p JOIN (SELECT server_name, max(collected_at) m FROM p GROUP BY 1) x
       ON p.server_name = x.server_name AND p.collected_at = x.m),
t AS (SELECT server_name, plan_handle, max(batch_text) AS batch_text FROM query_stat_snapshots GROUP BY ALL)
SELECT lp.server_name, lp.plan_handle, objtype, usecounts, size_in_bytes, t.batch_text, query_plan
FROM lp JOIN t ON t.server_name = lp.server_name AND t.plan_handle = lp.plan_handle WHERE t.batch_text ILIKE '%Invoice%'
