-- Top 20 cached statements by CPU per server in its latest snapshot, with averages, text and plan.
WITH s AS (SELECT DISTINCT ON (server_name, collected_at, plan_handle, statement_start_offset, statement_end_offset) *
           FROM query_stat_snapshots),
l AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m),
r AS (SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY total_worker_time DESC, plan_handle,
                                   statement_start_offset, statement_end_offset) AS query_rank FROM l),
p AS (SELECT server_name, plan_handle, arg_max_null(query_plan, collected_at) AS query_plan FROM plan_cache GROUP BY ALL),
c AS (SELECT DISTINCT ON (server_name, database_id) server_name, database_id, name FROM db_catalog)
SELECT r.server_name, query_rank::INT AS query_rank, r.plan_handle, statement_start_offset, statement_end_offset, batch_text,
       c.name AS database_name, total_worker_time, execution_count,
       CASE WHEN execution_count = 0 THEN 0 ELSE trunc(total_worker_time / execution_count) END::BIGINT AS avg_worker_time,
       CASE WHEN execution_count = 0 THEN 0 ELSE trunc(total_elapsed_time / execution_count) END::BIGINT AS avg_elapsed_time,
       CASE WHEN date_diff('second', creation_time, collected_at) = 0 THEN 0
            ELSE trunc(execution_count / date_diff('second', creation_time, collected_at)) END::BIGINT AS calls_per_second,
       max_logical_reads, max_logical_writes, date_diff('minute', creation_time, collected_at)::BIGINT AS age_minutes,
       query_plan_hash, p.query_plan
FROM r LEFT JOIN c ON c.server_name = r.server_name AND c.database_id = r.database_id
LEFT JOIN p ON p.server_name = r.server_name AND p.plan_handle = r.plan_handle
WHERE query_rank <= 20
