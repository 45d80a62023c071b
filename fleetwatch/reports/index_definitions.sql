-- Per index of each server's latest sample: key and included column lists, indexes on its table.
WITH s AS (SELECT DISTINCT ON (server_name, database_id, object_id, index_id, collected_at) * FROM index_snapshots),
l AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m WHERE index_id > 0)
SELECT server_name, database_id, object_id, index_id, schema_name, table_name, index_name, type_desc, is_unique,
       array_to_string(key_columns, ', ') AS key_list, coalesce(array_to_string(included_columns, ', '), '') AS included_list,
       (count(*) OVER (PARTITION BY server_name, database_id, object_id))::INT AS indexes_on_table
FROM l
