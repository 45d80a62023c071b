-- Per server: failed enabled jobs since yesterday, databases without a full backup, worst exposure.
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_name, job_id
                                 ORDER BY run_date DESC, run_time DESC, instance_id DESC) rn
                          FROM job_history WHERE step_id = 0 AND job_enabled) WHERE rn = 1),
f AS (SELECT server_name, count(*) AS k FROM n WHERE run_status = 0 AND run_date >= 20261130 GROUP BY 1),
c AS (SELECT DISTINCT ON (server_name, database_id) * FROM db_catalog),
u AS (SELECT server_name, count(*) AS k FROM c WHERE lower(name) <> 'tempdb' AND NOT EXISTS (
        SELECT 1 FROM backup_history b WHERE b.server_name = c.server_name AND lower(b.database_name) = lower(c.name)
          AND b.type = 'D' AND b.device_type <> 7) GROUP BY 1),
sets AS (SELECT DISTINCT ON (server_name, backup_set_id) server_name, lower(database_name) AS db, backup_finish_date
         FROM backup_history),
kept AS (SELECT * FROM sets WHERE backup_finish_date >= TIMESTAMP '2026-11-17 00:00:00' AND db NOT IN ('master', 'model', 'msdb')),
g AS (SELECT k.server_name, date_diff('minute', k.backup_finish_date,
             (SELECT min(x.backup_finish_date) FROM kept x WHERE x.server_name = k.server_name AND x.db = k.db
                AND x.backup_finish_date > k.backup_finish_date)) AS gap FROM kept k),
e AS (SELECT server_name, max(gap) AS m FROM g GROUP BY 1)
SELECT s.server_name, coalesce(f.k, 0)::BIGINT AS failed_jobs, coalesce(u.k, 0)::BIGINT AS unprotected_databases,
       e.m::BIGINT AS max_exposure_minutes
FROM (SELECT DISTINCT server_name FROM fleet_servers) s LEFT JOIN f USING (server_name) LEFT JOIN u USING (server_name)
LEFT JOIN e USING (server_name)
