-- Largest 100 single-use ad hoc plans per server in the latest plan-cache snapshot, with text.
WITH p AS (SELECT DISTINCT ON (server_name, collected_at, plan_handle) * FROM plan_cache),
lp AS (SELECT p.* FROM p JOIN (SELECT server_name, max(collected_at) m FROM p GROUP BY 1) x
       ON p.server_name = x.server_name AND p.collected_at = x.m WHERE objtype = 'Adhoc' AND usecounts = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY size_in_bytes DESC, plan_handle) rn FROM lp),
t AS (SELECT server_name, plan_handle, max(batch_text) AS batch_text FROM query_stat_snapshots GROUP BY ALL)
SELECT r.server_name, r.plan_handle, size_in_bytes, t.batch_text FROM r
LEFT JOIN t ON t.server_name = r.server_name AND t.plan_handle = r.plan_handle WHERE rn <= 100
