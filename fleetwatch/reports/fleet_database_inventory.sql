-- Catalog databases tagged with their server's environment, version and edition.
SELECT c.server_name, c.database_id, c.name, c.state_desc, c.recovery_model_desc, lower(trim(f.environment)) AS environment,
       trim(f.product_version) AS product_version, f.edition, c.database_id BETWEEN 1 AND 4 AS is_system
FROM (SELECT DISTINCT ON (server_name, database_id) * FROM db_catalog) c
LEFT JOIN (SELECT DISTINCT ON (server_name) * FROM fleet_servers) f ON f.server_name = c.server_name
