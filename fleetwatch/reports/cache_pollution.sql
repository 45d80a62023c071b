-- Per server and object type in the latest plan-cache snapshot: plans, MB, use and single-use waste.
WITH p AS (SELECT DISTINCT ON (server_name, collected_at, plan_handle) * FROM plan_cache),
l AS (SELECT p.* FROM p JOIN (SELECT server_name, max(collected_at) m FROM p GROUP BY 1) x
      ON p.server_name = x.server_name AND p.collected_at = x.m),
a AS (SELECT server_name, objtype, count(*) AS n, sum(size_in_bytes) AS b, sum(usecounts) AS u,
             count(*) FILTER (WHERE usecounts = 1) AS su, coalesce(sum(size_in_bytes) FILTER (WHERE usecounts = 1), 0) AS sb
      FROM l GROUP BY ALL)
SELECT server_name, objtype, n AS total_plans, ((b::HUGEINT * 2000000 + 1048576) // 2097152 / 1000000)::DECIMAL(24,6) AS total_mb,
       (u // n)::BIGINT AS avg_use_count, su AS single_use_plans,
       ((sb::HUGEINT * 2000000 + 1048576) // 2097152 / 1000000)::DECIMAL(24,6) AS single_use_mb,
       CASE WHEN b = 0 THEN NULL ELSE ((sb::HUGEINT * 100 * 2000000 + b) // (2 * b) / 1000000) END::DECIMAL(24,6) AS percent_wasted
FROM a
