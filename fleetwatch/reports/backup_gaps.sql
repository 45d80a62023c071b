-- Per backup set: minutes since the previous backup of the same database, duration and MB/s.
WITH s AS (
    SELECT DISTINCT ON (server_name, backup_set_id) server_name, backup_set_id, lower(database_name) AS db, type,
           backup_start_date, backup_finish_date, backup_size
    FROM backup_history
), p AS (
    SELECT s.*, (SELECT max(q.backup_finish_date) FROM s q WHERE q.server_name = s.server_name AND q.db = s.db
                   AND q.backup_finish_date < s.backup_finish_date) AS previous_finish
    FROM s
)
SELECT server_name, backup_set_id, db AS database_name, type, backup_start_date, backup_finish_date, previous_finish,
       date_diff('minute', previous_finish, backup_finish_date)::BIGINT AS minutes_since_previous,
       date_diff('second', backup_start_date, backup_finish_date)::BIGINT AS duration_seconds,
       CASE WHEN date_diff('second', backup_start_date, backup_finish_date) = 0 THEN 0.0
            ELSE backup_size / 1048576.0 / date_diff('second', backup_start_date, backup_finish_date) END AS mb_per_sec
FROM p
