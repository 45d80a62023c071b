-- Per database: file sizes from the latest I/O sample and reserved/data/index/unused space from index pages.
WITH f AS (SELECT DISTINCT ON (server_name, collected_at, database_id, file_id) * FROM file_io_snapshots),
lf AS (SELECT f.* FROM f JOIN (SELECT server_name, max(collected_at) m FROM f GROUP BY 1) x
       ON f.server_name = x.server_name AND f.collected_at = x.m),
fs AS (SELECT server_name, database_id, sum(CASE WHEN file_type = 'ROWS' THEN size_on_disk_bytes ELSE 0 END) AS db_bytes,
              sum(CASE WHEN file_type = 'LOG' THEN size_on_disk_bytes ELSE 0 END) AS log_bytes FROM lf GROUP BY ALL),
s AS (SELECT DISTINCT ON (server_name, database_id, object_id, index_id, collected_at) * FROM index_snapshots),
li AS (SELECT s.* FROM s JOIN (SELECT server_name, max(collected_at) m FROM s GROUP BY 1) x
       ON s.server_name = x.server_name AND s.collected_at = x.m),
ps AS (SELECT server_name, database_id, sum(total_pages) AS t, sum(used_pages) AS u, sum(data_pages) AS d FROM li GROUP BY ALL),
c AS (SELECT DISTINCT ON (server_name, database_id) server_name, database_id, name, state_desc FROM db_catalog),
j AS (SELECT c.server_name, c.database_id, c.name AS database_name, c.state_desc, coalesce(db_bytes, 0) AS db_bytes,
             coalesce(log_bytes, 0) AS log_bytes, coalesce(t, 0) AS t, coalesce(u, 0) AS u, coalesce(d, 0) AS d
      FROM c LEFT JOIN fs USING (server_name, database_id) LEFT JOIN ps USING (server_name, database_id))
SELECT server_name, database_id, database_name, state_desc,
       ((db_bytes::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS data_file_mb,
       ((log_bytes::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS log_file_mb,
       ((t::HUGEINT * 8 * 200 + 1024) // 2048 / 100)::DECIMAL(20,2) AS reserved_mb,
       ((d::HUGEINT * 8 * 200 + 1024) // 2048 / 100)::DECIMAL(20,2) AS data_mb,
       (sign(u - d) * ((abs(u - d)::HUGEINT * 8 * 200 + 1024) // 2048) / 100)::DECIMAL(20,2) AS index_mb,
       (sign(t - u) * ((abs(t - u)::HUGEINT * 8 * 200 + 1024) // 2048) / 100)::DECIMAL(20,2) AS unused_mb,
       ((greatest(db_bytes - t * 8192, 0)::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS unallocated_mb
FROM j
