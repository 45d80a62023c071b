-- Distinct per-file I/O rows without nulls, negative counters or unknown file types, with their date.
SELECT DISTINCT *, CAST(collected_at AS DATE) AS collected_date
FROM file_io_snapshots
WHERE server_name IS NOT NULL AND collected_at IS NOT NULL AND database_id IS NOT NULL AND file_id IS NOT NULL
  AND physical_name IS NOT NULL AND file_type IN ('ROWS', 'LOG')
  AND sample_ms >= 0 AND num_of_reads >= 0 AND num_of_bytes_read >= 0 AND io_stall_read_ms >= 0 AND num_of_writes >= 0
  AND num_of_bytes_written >= 0 AND io_stall_write_ms >= 0 AND io_stall >= 0 AND size_on_disk_bytes >= 0
