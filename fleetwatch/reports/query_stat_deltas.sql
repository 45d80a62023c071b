-- Per cached statement, increments between its consecutive snapshots; recreated entries restart.
WITH s AS (SELECT DISTINCT ON (server_name, collected_at, plan_handle, statement_start_offset, statement_end_offset) *
           FROM query_stat_snapshots),
l AS (SELECT *, lag(collected_at) OVER w AS ps, lag(creation_time) OVER w AS pc,
             lag(execution_count) OVER w AS p1, lag(total_worker_time) OVER w AS p2, lag(total_elapsed_time) OVER w AS p3,
             lag(total_logical_reads) OVER w AS p4, lag(total_physical_reads) OVER w AS p5, lag(total_logical_writes) OVER w AS p6
      FROM s WINDOW w AS (PARTITION BY server_name, plan_handle, statement_start_offset, statement_end_offset ORDER BY collected_at)),
k AS (SELECT *, (creation_time IS DISTINCT FROM pc OR execution_count < p1 OR total_worker_time < p2 OR total_elapsed_time < p3
                 OR total_logical_reads < p4 OR total_physical_reads < p5 OR total_logical_writes < p6) AS r
      FROM l WHERE ps IS NOT NULL)
SELECT server_name, plan_handle, statement_start_offset, statement_end_offset, query_hash, ps AS interval_start,
       collected_at AS interval_end,
       CASE WHEN r THEN execution_count ELSE execution_count - p1 END AS executions,
       CASE WHEN r THEN total_worker_time ELSE total_worker_time - p2 END AS worker_time,
       CASE WHEN r THEN total_elapsed_time ELSE total_elapsed_time - p3 END AS elapsed_time,
       CASE WHEN r THEN total_logical_reads ELSE total_logical_reads - p4 END AS logical_reads,
       CASE WHEN r THEN total_physical_reads ELSE total_physical_reads - p5 END AS physical_reads,
       CASE WHEN r THEN total_logical_writes ELSE total_logical_writes - p6 END AS logical_writes,
       r AS was_reset
FROM k
