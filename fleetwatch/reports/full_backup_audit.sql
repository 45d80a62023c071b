-- Per database (tempdb excluded): its latest full backup with size, minutes, age, device and files.
WITH c AS (SELECT DISTINCT ON (server_name, database_id) * FROM db_catalog WHERE lower(name) <> 'tempdb'),
s AS (SELECT DISTINCT ON (server_name, backup_set_id) *, lower(database_name) AS db FROM backup_history WHERE type = 'D'),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_name, db ORDER BY backup_finish_date DESC, backup_set_id DESC) rn
                     FROM s) WHERE rn = 1),
f AS (SELECT DISTINCT server_name AS server, lower(x.path) AS path FROM (SELECT server_name, unnest(storage_files) AS x FROM server_reports)),
m AS (SELECT server_name, backup_set_id, array_to_string(list_sort(list_distinct(list(physical_device_name))), ', ') AS backup_files,
             count(*) AS media_files, bool_and(f.path IS NOT NULL) AS file_exists
      FROM (SELECT DISTINCT ON (server_name, backup_set_id, family_sequence_number) * FROM backup_history) b
      LEFT JOIN f ON f.server = b.server_name AND f.path = lower(b.physical_device_name) GROUP BY ALL)
SELECT c.server_name, c.database_id, c.name AS database_name, n.backup_set_id, n.backup_finish_date,
       ((n.backup_size::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS size_mb,
       date_diff('minute', n.backup_start_date, n.backup_finish_date)::BIGINT AS duration_minutes,
       date_diff('day', n.backup_finish_date, TIMESTAMP '2026-12-01 00:00:00')::BIGINT AS age_days,
       CASE WHEN n.device_type IS NULL THEN NULL WHEN n.device_type IN (2, 102) THEN 'Disk' WHEN n.device_type IN (5, 105) THEN 'Tape'
            WHEN n.device_type = 9 THEN 'URL' ELSE 'Other' END AS device_desc,
       m.backup_files, m.media_files, n.expiration_date < TIMESTAMP '2026-12-01 00:00:00' AS is_expired,
       m.file_exists
FROM c LEFT JOIN n ON n.server_name = c.server_name AND n.db = lower(c.name)
LEFT JOIN m ON m.server_name = n.server_name AND m.backup_set_id = n.backup_set_id
