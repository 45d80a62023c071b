-- Job-outcome rows starting in November 2026, decoded.
WITH h AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0),
d AS (SELECT *, try_strptime(lpad(run_date::VARCHAR, 8, '0') || lpad(run_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') AS run_start,
             ((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100)::INT AS secs
      FROM h)
SELECT server_name, instance_id, job_name, run_start, run_start + secs * INTERVAL 1 SECOND AS run_end,
       secs AS run_duration_seconds,
       lpad((secs // 3600)::VARCHAR, 2, '0') || ':' || lpad(((secs // 60) % 60)::VARCHAR, 2, '0') || ':' || lpad((secs % 60)::VARCHAR, 2, '0') AS duration_label,
       CASE run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry' WHEN 3 THEN 'Canceled'
                       WHEN 4 THEN 'In Progress' ELSE 'Unknown' END AS status_desc, message
FROM d WHERE run_start >= TIMESTAMP '2026-11-01' AND run_start < TIMESTAMP '2026-12-01'
