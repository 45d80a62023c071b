-- Largest gap in minute boundaries between successive distinct backup finishes per database
-- over the 14 days before 2026-12-01, and the open gap from the latest finish to then.
WITH sets AS (
    SELECT DISTINCT ON (server_name, backup_set_id)
           server_name, backup_set_id, lower(database_name) AS database_name, backup_finish_date
    FROM backup_history
), kept AS (
    SELECT * FROM sets
    WHERE backup_finish_date >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 14 DAY
      AND database_name NOT IN ('master', 'model', 'msdb')
), gaps AS (
    SELECT k.server_name, k.database_name,
           (SELECT min(n.backup_finish_date) FROM kept n
             WHERE n.server_name = k.server_name AND n.database_name = k.database_name
               AND n.backup_finish_date > k.backup_finish_date) AS next_finish,
           k.backup_finish_date
    FROM kept k
)
SELECT server_name, database_name,
       count(*)::BIGINT AS backups,
       max(date_diff('minute', backup_finish_date, next_finish))::BIGINT AS max_minutes_of_data_loss,
       date_diff('minute', max(backup_finish_date), TIMESTAMP '2026-12-01 00:00:00')::BIGINT AS open_gap_minutes
FROM gaps
GROUP BY server_name, database_name
