-- Per job: current and longest run of consecutive failed outcomes, newest failure and success.
WITH h AS (SELECT DISTINCT ON (server_name, instance_id) * FROM job_history WHERE step_id = 0),
b AS (SELECT *, sum(CASE WHEN run_status = 0 THEN 0 ELSE 1 END) OVER (PARTITION BY server_name, job_id
             ORDER BY run_date, run_time, instance_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS blk,
             row_number() OVER (PARTITION BY server_name, job_id ORDER BY run_date DESC, run_time DESC, instance_id DESC) AS rn
      FROM h),
r AS (SELECT server_name, job_id, blk, count(*) AS len FROM b WHERE run_status = 0 GROUP BY ALL),
n AS (SELECT * FROM b WHERE rn = 1),
t AS (SELECT server_name, job_id,
             max(try_strptime(lpad(run_date::VARCHAR, 8, '0') || lpad(run_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S')) FILTER (WHERE run_status = 0) AS last_failure,
             max(try_strptime(lpad(run_date::VARCHAR, 8, '0') || lpad(run_time::VARCHAR, 6, '0'), '%Y%m%d%H%M%S')) FILTER (WHERE run_status = 1) AS last_success
      FROM h GROUP BY ALL)
SELECT n.server_name, n.job_id, n.job_name,
       (CASE WHEN n.run_status = 0 THEN (SELECT len FROM r WHERE r.server_name = n.server_name AND r.job_id = n.job_id AND r.blk = n.blk) ELSE 0 END)::BIGINT AS current_failure_streak,
       coalesce((SELECT max(len) FROM r WHERE r.server_name = n.server_name AND r.job_id = n.job_id), 0)::BIGINT AS longest_failure_streak,
       t.last_failure, t.last_success
FROM n JOIN t ON t.server_name = n.server_name AND t.job_id = n.job_id
