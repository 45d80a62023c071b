-- Databases grouped by where their newest full backup (disk or URL) lives, with its files.
WITH c AS (SELECT DISTINCT server_name, lower(name) AS db FROM db_catalog WHERE lower(name) <> 'tempdb'),
r AS (SELECT DISTINCT ON (server_name, backup_set_id, family_sequence_number) *, lower(database_name) AS db
      FROM backup_history WHERE type = 'D' AND device_type IN (2, 102, 9)),
k AS (SELECT r.* FROM r JOIN c USING (server_name, db)),
n AS (SELECT server_name, db, backup_set_id FROM (
        SELECT server_name, db, backup_set_id, row_number() OVER (PARTITION BY server_name, db
               ORDER BY backup_finish_date DESC, backup_set_id DESC) rn
        FROM (SELECT DISTINCT ON (server_name, backup_set_id) * FROM k)) WHERE rn = 1),
f AS (SELECT k.*, CASE WHEN device_type = 9 THEN 'URL' ELSE 'DISK' END AS location FROM k
      JOIN n ON n.server_name = k.server_name AND n.backup_set_id = k.backup_set_id)
SELECT server_name, location, count(DISTINCT db) AS database_count,
       array_to_string(list_sort(list_distinct(list(db))), ', ') AS databases,
       array_to_string(list_sort(list_distinct(list(physical_device_name))), ', ') AS backup_files
FROM f GROUP BY ALL
