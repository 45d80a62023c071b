-- Per file of each server's latest sample: latencies, KB/s and bytes per operation (truncating).
WITH f AS (SELECT DISTINCT ON (server_name, collected_at, database_id, file_id) * FROM file_io_snapshots),
l AS (SELECT f.* FROM f JOIN (SELECT server_name, max(collected_at) m FROM f GROUP BY 1) x
      ON f.server_name = x.server_name AND f.collected_at = x.m)
SELECT server_name, database_id, file_id, left(physical_name, 2) AS volume, physical_name,
       CASE WHEN num_of_reads = 0 THEN 0 ELSE trunc(io_stall_read_ms / num_of_reads) END::BIGINT AS read_latency_ms,
       CASE WHEN num_of_writes = 0 THEN 0 ELSE trunc(io_stall_write_ms / num_of_writes) END::BIGINT AS write_latency_ms,
       CASE WHEN num_of_reads + num_of_writes = 0 THEN 0 ELSE trunc(io_stall / (num_of_reads + num_of_writes)) END::BIGINT AS latency_ms,
       CASE WHEN num_of_reads = 0 THEN 0.0 WHEN sample_ms < 1000 THEN NULL
            ELSE (num_of_bytes_read // (sample_ms // 1000)) / 1024.0 END AS kb_read_per_sec,
       CASE WHEN num_of_writes = 0 THEN 0.0 WHEN sample_ms < 1000 THEN NULL
            ELSE (num_of_bytes_written // (sample_ms // 1000)) / 1024.0 END AS kb_written_per_sec,
       CASE WHEN num_of_reads = 0 THEN 0 ELSE num_of_bytes_read // num_of_reads END::BIGINT AS bytes_per_read,
       CASE WHEN num_of_writes = 0 THEN 0 ELSE num_of_bytes_written // num_of_writes END::BIGINT AS bytes_per_write,
       CASE WHEN num_of_reads + num_of_writes = 0 THEN 0
            ELSE (num_of_bytes_read + num_of_bytes_written) // (num_of_reads + num_of_writes) END::BIGINT AS bytes_per_transfer
FROM l
