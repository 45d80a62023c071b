-- Monthly MB/s of full backups over 5 GiB lasting more than a second, truncated.
WITH s AS (SELECT DISTINCT ON (server_name, backup_set_id) * FROM backup_history),
k AS (SELECT server_name, backup_finish_date, backup_size::DOUBLE / date_diff('second', backup_start_date, backup_finish_date) / 1048576 AS r
      FROM s WHERE type = 'D' AND backup_size > 5368709120 AND date_diff('second', backup_start_date, backup_finish_date) > 1)
SELECT server_name, year(backup_finish_date)::INT AS backup_year, month(backup_finish_date)::INT AS backup_month,
       count(*) AS backups, trunc(avg(r))::INT AS throughput_mb_sec_avg, trunc(min(r))::INT AS throughput_mb_sec_min,
       trunc(max(r))::INT AS throughput_mb_sec_max
FROM k GROUP BY ALL
