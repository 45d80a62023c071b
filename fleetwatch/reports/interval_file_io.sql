-- Per file and interval between consecutive samples of a server: latency and bytes per operation.
WITH f AS (SELECT DISTINCT ON (server_name, collected_at, database_id, file_id) * FROM file_io_snapshots),
t AS (SELECT server_name, collected_at AS e, lag(collected_at) OVER (PARTITION BY server_name ORDER BY collected_at) AS s
      FROM (SELECT DISTINCT server_name, collected_at FROM f)),
j AS (SELECT t.server_name, t.s, t.e, c.database_id, c.file_id, c.file_type,
             c.num_of_reads - o.num_of_reads AS r, c.num_of_writes - o.num_of_writes AS w,
             c.io_stall_read_ms - o.io_stall_read_ms AS sr, c.io_stall_write_ms - o.io_stall_write_ms AS sw,
             c.num_of_bytes_read - o.num_of_bytes_read AS br, c.num_of_bytes_written - o.num_of_bytes_written AS bw,
             c.num_of_reads AS cr, c.num_of_writes AS cw, c.io_stall_read_ms AS csr, c.io_stall_write_ms AS csw,
             c.num_of_bytes_read AS cbr, c.num_of_bytes_written AS cbw
      FROM t JOIN f c ON c.server_name = t.server_name AND c.collected_at = t.e
      JOIN f o ON o.server_name = t.server_name AND o.collected_at = t.s AND o.database_id = c.database_id AND o.file_id = c.file_id),
k AS (SELECT *, (r < 0 OR w < 0 OR sr < 0 OR sw < 0 OR br < 0 OR bw < 0) AS reset FROM j),
v AS (SELECT server_name, s, e, database_id, file_id, file_type, reset,
             CASE WHEN reset THEN cr ELSE r END AS r, CASE WHEN reset THEN cw ELSE w END AS w,
             CASE WHEN reset THEN csr ELSE sr END AS sr, CASE WHEN reset THEN csw ELSE sw END AS sw,
             CASE WHEN reset THEN cbr ELSE br END AS br, CASE WHEN reset THEN cbw ELSE bw END AS bw FROM k)
SELECT server_name, s AS interval_start, e AS interval_end, database_id, file_id, file_type, r AS reads, w AS writes,
       CASE WHEN r = 0 THEN 0 ELSE trunc(sr / r) END::BIGINT AS read_latency_ms,
       CASE WHEN w = 0 THEN 0 ELSE trunc(sw / w) END::BIGINT AS write_latency_ms,
       CASE WHEN r = 0 THEN 0 ELSE trunc(br / r) END::BIGINT AS bytes_per_read,
       CASE WHEN w = 0 THEN 0 ELSE trunc(bw / w) END::BIGINT AS bytes_per_write,
       reset AS was_reset
FROM v
