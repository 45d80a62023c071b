-- Per file sample with a later sample: size change and day boundaries to the next sample.
WITH f AS (SELECT DISTINCT ON (server_name, collected_at, database_id, file_id) * FROM file_io_snapshots),
n AS (SELECT *, lead(collected_at) OVER w AS next_collected_at, lead(size_on_disk_bytes) OVER w AS nb
      FROM f WINDOW w AS (PARTITION BY server_name, database_id, file_id ORDER BY collected_at))
SELECT server_name, database_id, file_id, collected_at, next_collected_at,
       ((size_on_disk_bytes::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS size_mb,
       ((nb::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2) AS next_size_mb,
       (((nb::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2)
        - ((size_on_disk_bytes::HUGEINT * 200 + 1048576) // 2097152 / 100)::DECIMAL(20,2))::DECIMAL(20,2) AS change_mb,
       date_diff('day', collected_at, next_collected_at)::INT AS days_between,
       ((nb::HUGEINT * 200 + 1048576) // 2097152) > ((size_on_disk_bytes::HUGEINT * 200 + 1048576) // 2097152) AS grew
FROM n WHERE next_collected_at IS NOT NULL
