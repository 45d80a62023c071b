-- Per procedure, plan and hour: measured executions with averages weighted by executions.
WITH r AS (SELECT DISTINCT ON (server_name, query_id, plan_id, database_id, object_id, interval_start, interval_end, execution_type) *
           FROM query_store_runtime WHERE object_id IS NOT NULL),
o AS (SELECT server_name, database_id, object_id, max(schema_name) AS schema_name, max(object_name) AS procedure_name FROM object_catalog GROUP BY ALL)
SELECT r.server_name, r.database_id, r.object_id, o.schema_name, o.procedure_name, plan_id, interval_start, interval_end,
       count(DISTINCT query_id) AS statements, sum(count_executions) AS executions,
       sum(CASE WHEN execution_type <> 0 THEN count_executions ELSE 0 END) AS unfinished_executions,
       sum(avg_duration * count_executions) / sum(count_executions) AS avg_duration_us,
       sum(avg_cpu_time * count_executions) / sum(count_executions) AS avg_cpu_us,
       sum(avg_logical_io_reads * count_executions) / sum(count_executions) AS avg_logical_reads
FROM r LEFT JOIN o ON o.server_name = r.server_name AND o.database_id = r.database_id AND o.object_id = r.object_id GROUP BY ALL
