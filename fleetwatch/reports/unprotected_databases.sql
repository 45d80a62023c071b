-- Databases other than tempdb without a full backup on a non-third-party device.
SELECT DISTINCT ON (server_name, database_id) server_name, database_id, name, state_desc, recovery_model_desc
FROM db_catalog c
WHERE lower(name) <> 'tempdb' AND NOT EXISTS (
  SELECT 1 FROM backup_history b WHERE b.server_name = c.server_name AND lower(b.database_name) = lower(c.name)
    AND b.type = 'D' AND b.device_type <> 7)
