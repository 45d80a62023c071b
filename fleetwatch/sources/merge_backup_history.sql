-- Backup history merged by (server, backup set, media family): distinct valid rows.
SELECT DISTINCT ON (server_name, backup_set_id, family_sequence_number)
       server_name, backup_set_id, family_sequence_number, media_set_id, database_name, type, backup_start_date,
       backup_finish_date, backup_size, compressed_backup_size, is_copy_only, device_type, physical_device_name
FROM backup_history
WHERE type IN ('D', 'I', 'L', 'F', 'G', 'P', 'Q') AND NOT (backup_finish_date < backup_start_date)
