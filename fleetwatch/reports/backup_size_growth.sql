-- Per full backup set: previous full backup of the database, size change in MB and percent.
WITH s AS (SELECT DISTINCT ON (server_name, backup_set_id) server_name, backup_set_id, lower(database_name) AS db,
                  backup_finish_date, backup_size FROM backup_history WHERE type = 'D'),
p AS (SELECT s.*, (SELECT max(q.backup_finish_date) FROM s q WHERE q.server_name = s.server_name AND q.db = s.db
                     AND q.backup_finish_date < s.backup_finish_date) AS previous_finish FROM s),
z AS (SELECT server_name, db, backup_finish_date AS previous_finish, max(backup_size) AS prev_size FROM s GROUP BY ALL),
j AS (SELECT p.*, z.prev_size FROM p LEFT JOIN z USING (server_name, db, previous_finish))
SELECT server_name, db AS database_name, backup_set_id, backup_finish_date,
       ((backup_size::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS size_mb, previous_finish,
       ((prev_size::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS previous_size_mb,
       (((backup_size::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2)
        - ((prev_size::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2))::DECIMAL(20,2) AS change_mb,
       CASE WHEN prev_size = 0 THEN NULL ELSE
         (sign(backup_size - prev_size) * ((abs(backup_size - prev_size)::HUGEINT * 100 * 200 + prev_size) // (2 * prev_size)) / 100)
       END::DECIMAL(20,2) AS change_pct
FROM j
