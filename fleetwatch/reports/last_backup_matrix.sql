-- Per online database but tempdb: last full and differential (not copy-only), last two log backups.
WITH c AS (SELECT DISTINCT ON (server_name, database_id) * FROM db_catalog),
s AS (SELECT DISTINCT ON (server_name, backup_set_id) server_name, lower(database_name) AS db, type, is_copy_only,
             backup_finish_date FROM backup_history),
a AS (
  SELECT server_name, db,
         max(CASE WHEN type = 'D' AND NOT is_copy_only THEN backup_finish_date END) AS f,
         max(CASE WHEN type = 'I' AND NOT is_copy_only THEN backup_finish_date END) AS d,
         max(CASE WHEN type = 'L' THEN backup_finish_date END) AS l
  FROM s GROUP BY ALL),
l2 AS (SELECT s.server_name, s.db, max(s.backup_finish_date) AS l2 FROM s JOIN a USING (server_name, db)
       WHERE s.type = 'L' AND s.backup_finish_date < a.l GROUP BY ALL)
SELECT c.server_name, c.name AS database_name, c.recovery_model_desc AS recovery_model,
       coalesce(strftime(a.f, '%d/%m/%Y %H:%M'), 'No Full') AS last_full,
       coalesce(strftime(a.d, '%d/%m/%Y %H:%M'), 'No Diff') AS last_diff,
       coalesce(strftime(a.l, '%d/%m/%Y %H:%M'), 'No Log') AS last_log,
       coalesce(strftime(l2.l2, '%d/%m/%Y %H:%M'), 'No Log') AS last_log2
FROM c LEFT JOIN a ON a.server_name = c.server_name AND a.db = lower(c.name)
LEFT JOIN l2 ON l2.server_name = c.server_name AND l2.db = lower(c.name)
WHERE upper(c.state_desc) = 'ONLINE' AND lower(c.name) <> 'tempdb'
