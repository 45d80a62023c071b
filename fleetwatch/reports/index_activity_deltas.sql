-- Per index, usage increments between consecutive samples of the index.
WITH s AS (SELECT DISTINCT ON (server_name, database_id, object_id, index_id, collected_at) * FROM index_snapshots),
l AS (SELECT *, lag(collected_at) OVER w AS ps, lag(user_seeks) OVER w AS a, lag(user_scans) OVER w AS b,
             lag(user_lookups) OVER w AS c, lag(user_updates) OVER w AS d
      FROM s WINDOW w AS (PARTITION BY server_name, database_id, object_id, index_id ORDER BY collected_at)),
k AS (SELECT *, (user_seeks < a OR user_scans < b OR user_lookups < c OR user_updates < d) AS r FROM l WHERE ps IS NOT NULL)
SELECT server_name, database_id, object_id, index_id, ps AS interval_start, collected_at AS interval_end,
       CASE WHEN r THEN user_seeks ELSE user_seeks - a END AS seeks, CASE WHEN r THEN user_scans ELSE user_scans - b END AS scans,
       CASE WHEN r THEN user_lookups ELSE user_lookups - c END AS lookups,
       CASE WHEN r THEN user_updates ELSE user_updates - d END AS updates, r AS was_reset
FROM k
