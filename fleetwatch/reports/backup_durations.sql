-- Per database and type over the last calendar month: average and longest duration with labels.
WITH s AS (SELECT DISTINCT ON (server_name, backup_set_id) *, lower(database_name) AS db FROM backup_history),
k AS (SELECT s.*, date_diff('second', backup_start_date, backup_finish_date) AS d FROM s
      WHERE backup_start_date >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 MONTH
        AND EXISTS (SELECT 1 FROM db_catalog c WHERE c.server_name = s.server_name AND lower(c.name) = s.db)),
a AS (SELECT server_name, db, type, count(*) AS n, sum(d) AS t, max(d) AS mx FROM k GROUP BY ALL)
SELECT server_name, db AS database_name, type,
       CASE type WHEN 'D' THEN 'Full' WHEN 'I' THEN 'Differential' WHEN 'L' THEN 'Transaction Log' END AS type_desc,
       n AS backups, (t // n)::BIGINT AS avg_seconds, mx::BIGINT AS max_seconds,
       format('{} hs {} mins {} secs', (t // n) // 3600, ((t // n) // 60) % 60, (t // n) % 60) AS avg_label,
       format('{} hs {} mins {} secs', mx // 3600, (mx // 60) % 60, mx % 60) AS max_label
FROM a
