-- Per query, plan and wait category: measured wait time, the plan's total and its rank on the server.
WITH w AS (SELECT server_name, database_id, query_id, plan_id, unnest(query_store_waits) AS w FROM query_store_runtime),
c AS (SELECT server_name, database_id, query_id, plan_id, w.wait_category AS wait_category,
             sum(w.total_query_wait_time_ms)::BIGINT AS category_wait_time_ms FROM w GROUP BY ALL),
t AS (SELECT *, sum(category_wait_time_ms) OVER (PARTITION BY server_name, database_id, query_id, plan_id)::BIGINT
                AS total_query_wait_time_ms FROM c)
SELECT server_name, database_id, query_id, plan_id,
       dense_rank() OVER (PARTITION BY server_name ORDER BY total_query_wait_time_ms DESC NULLS LAST, database_id NULLS FIRST,
                          query_id NULLS FIRST, plan_id NULLS FIRST)::INT AS wait_rank,
       total_query_wait_time_ms, wait_category, category_wait_time_ms
FROM t
