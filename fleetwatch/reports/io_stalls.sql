-- Busy files of each server's latest sample with smoothed stall per operation.
WITH f AS (SELECT DISTINCT ON (server_name, collected_at, database_id, file_id) * FROM file_io_snapshots),
l AS (SELECT f.* FROM f JOIN (SELECT server_name, max(collected_at) m FROM f GROUP BY 1) x
      ON f.server_name = x.server_name AND f.collected_at = x.m
      WHERE num_of_reads > 10000 AND num_of_writes > 1000)
SELECT server_name, database_id, file_id, physical_name,
       ((io_stall_read_ms::HUGEINT * 20 + num_of_reads + 1) // (2 * (num_of_reads + 1)) / 10)::DECIMAL(10,1) AS avg_read_stall_ms,
       ((io_stall_write_ms::HUGEINT * 20 + num_of_writes + 1) // (2 * (num_of_writes + 1)) / 10)::DECIMAL(10,1) AS avg_write_stall_ms,
       (((io_stall_read_ms + io_stall_write_ms)::HUGEINT * 20 + num_of_reads + num_of_writes + 1)
         // (2 * (num_of_reads + num_of_writes + 1)) / 10)::DECIMAL(10,1) AS avg_io_stall_ms,
       ((size_on_disk_bytes::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(18,2) AS size_mb,
       io_stall_read_ms + io_stall_write_ms AS io_stalls, num_of_reads + num_of_writes AS total_io
FROM l
