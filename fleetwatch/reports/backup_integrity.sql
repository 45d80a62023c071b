-- Per database: backup sets, damaged ones, ones without checksums and the newest of each kind.
WITH s AS (SELECT DISTINCT ON (server_name, backup_set_id) *, lower(database_name) AS db FROM backup_history)
SELECT server_name, db AS database_name, count(*) AS backups, count(*) FILTER (WHERE is_damaged) AS damaged,
       count(*) FILTER (WHERE NOT has_backup_checksums) AS without_checksums,
       max(backup_finish_date) FILTER (WHERE is_damaged) AS last_damaged,
       max(backup_finish_date) FILTER (WHERE NOT has_backup_checksums) AS last_without_checksums,
       max(backup_finish_date) AS last_backup
FROM s GROUP BY ALL
