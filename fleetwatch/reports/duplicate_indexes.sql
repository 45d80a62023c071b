-- Groups of indexes of one table (latest sample) with the same ordered key columns.
WITH s AS (SELECT DISTINCT ON (server_name, database_id, object_id, index_id, collected_at) * FROM index_snapshots),
l AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
      ON s.server_name = x.server_name AND s.collected_at = x.m WHERE index_id > 0)
SELECT server_name, database_id, object_id, min(table_name) AS table_name, array_to_string(key_columns, ', ') AS key_list,
       count(*) AS indexes, array_to_string(list_sort(list(index_name)), ', ') AS index_names,
       count(*) FILTER (WHERE is_unique) AS unique_indexes, sum(used_pages) AS used_pages
FROM l GROUP BY server_name, database_id, object_id, array_to_string(key_columns, ', ') HAVING count(*) > 1
