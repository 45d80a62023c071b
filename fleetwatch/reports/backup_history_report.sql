-- Media-family rows of backups started in the last 7 days.
SELECT DISTINCT ON (server_name, backup_set_id, family_sequence_number)
       server_name, database_name, backup_set_id, family_sequence_number,
       CASE type WHEN 'D' THEN 'Full' WHEN 'I' THEN 'Differential' WHEN 'L' THEN 'Log' WHEN 'F' THEN 'File'
                 WHEN 'G' THEN 'Differential file' WHEN 'P' THEN 'Partial' WHEN 'Q' THEN 'Differential partial' END AS type_desc,
       backup_start_date, backup_finish_date, expiration_date,
       CASE WHEN device_type IN (2, 102) THEN 'Disk' WHEN device_type IN (5, 105) THEN 'Tape'
            WHEN device_type = 9 THEN 'URL' ELSE 'Other' END AS device_desc,
       physical_device_name, compressed_backup_size < backup_size AS is_compressed,
       key_algorithm IS NOT NULL AS is_encrypted,
       ((backup_size::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS size_mb
FROM backup_history WHERE backup_start_date >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY
