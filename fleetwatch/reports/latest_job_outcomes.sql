-- Newest outcome of each enabled job if dated on or after the day before 2026-12-01.
WITH n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_name, job_id
                                 ORDER BY run_date DESC, run_time DESC, instance_id DESC) rn
                          FROM job_history WHERE step_id = 0 AND job_enabled) WHERE rn = 1)
SELECT server_name, job_id, job_name, instance_id,
       try_strptime(lpad(run_date::VARCHAR, 8, '0') || lpad(run_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S') AS run_start,
       run_status, CASE run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry'
                                   WHEN 3 THEN 'Cancelled' END AS status_desc, message
FROM n WHERE run_date >= 20261130
