-- Newest backup set per database (ignoring case) and type, one row per media family.
WITH s AS (SELECT DISTINCT ON (server_name, backup_set_id) *, lower(database_name) AS db FROM backup_history),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_name, db, type
                            ORDER BY backup_finish_date DESC, backup_set_id DESC) rn FROM s) WHERE rn = 1),
c30 AS (SELECT server_name, db, type, count(*) AS k FROM s
        WHERE backup_finish_date >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY
          AND backup_finish_date <= TIMESTAMP '2026-12-01 00:00:00' GROUP BY ALL),
m AS (SELECT DISTINCT ON (server_name, backup_set_id, family_sequence_number) * FROM backup_history),
c AS (SELECT DISTINCT ON (server_name, database_id) server_name, lower(name) AS db, recovery_model_desc, state_desc FROM db_catalog)
SELECT m.server_name, m.database_name, m.type, m.backup_set_id, m.family_sequence_number, m.backup_finish_date,
       m.physical_device_name, m.device_type,
       ((m.backup_size::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS size_mb,
       ((m.compressed_backup_size::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS compressed_mb,
       CASE WHEN m.compressed_backup_size = 0 THEN NULL ELSE m.backup_size / m.compressed_backup_size END AS compression_ratio,
       m.key_algorithm IS NOT NULL AS is_encrypted,
       date_diff('second', m.backup_start_date, m.backup_finish_date)::BIGINT AS duration_seconds,
       coalesce(c30.k, 0)::BIGINT AS backups_30d, c.recovery_model_desc AS recovery_model, c.state_desc
FROM n JOIN m ON m.server_name = n.server_name AND m.backup_set_id = n.backup_set_id
LEFT JOIN c30 ON c30.server_name = n.server_name AND c30.db = n.db AND c30.type = n.type
LEFT JOIN c ON c.server_name = n.server_name AND c.db = n.db
