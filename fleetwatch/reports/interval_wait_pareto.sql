-- Per server and interval between consecutive snapshots: waits covering 95 percent of accrued time.
WITH w AS (SELECT DISTINCT ON (server_name, collected_at, wait_type) * FROM wait_snapshots),
t AS (SELECT server_name, collected_at AS e, lag(collected_at) OVER (PARTITION BY server_name ORDER BY collected_at) AS s
      FROM (SELECT DISTINCT server_name, collected_at FROM w)),
j AS (SELECT t.server_name, t.s, t.e, c.wait_type, o.wait_type IS NULL AS is_new,
             c.waiting_tasks_count AS c1, c.wait_time_ms AS c2, c.signal_wait_time_ms AS c3,
             o.waiting_tasks_count AS o1, o.wait_time_ms AS o2, o.signal_wait_time_ms AS o3
      FROM t JOIN w c ON c.server_name = t.server_name AND c.collected_at = t.e
      LEFT JOIN w o ON o.server_name = t.server_name AND o.collected_at = t.s AND o.wait_type = c.wait_type
      WHERE t.s IS NOT NULL),
d AS (SELECT server_name, s, e, wait_type, is_new,
             CASE WHEN is_new OR c1 < o1 OR c2 < o2 OR c3 < o3 THEN c1 ELSE c1 - o1 END AS n,
             CASE WHEN is_new OR c1 < o1 OR c2 < o2 OR c3 < o3 THEN c2 ELSE c2 - o2 END AS ms,
             CASE WHEN is_new OR c1 < o1 OR c2 < o2 OR c3 < o3 THEN c3 ELSE c3 - o3 END AS sig
      FROM j),
k AS (SELECT * FROM d WHERE ms > 0 AND (is_new OR n > 0) AND wait_type NOT IN (
  'BROKER_EVENTHANDLER','BROKER_RECEIVE_WAITFOR','BROKER_TASK_STOP','BROKER_TO_FLUSH','BROKER_TRANSMITTER',
  'CHECKPOINT_QUEUE','CHKPT','CLR_AUTO_EVENT','CLR_MANUAL_EVENT','CLR_SEMAPHORE','DBMIRROR_DBM_EVENT',
  'DBMIRROR_EVENTS_QUEUE','DBMIRROR_WORKER_QUEUE','DBMIRRORING_CMD','DIRTY_PAGE_POLL','DISPATCHER_QUEUE_SEMAPHORE',
  'EXECSYNC','FSAGENT','FT_IFTS_SCHEDULER_IDLE_WAIT','FT_IFTSHC_MUTEX','HADR_CLUSAPI_CALL',
  'HADR_FILESTREAM_IOMGR_IOCOMPLETION','HADR_LOGCAPTURE_WAIT','HADR_NOTIFICATION_DEQUEUE','HADR_TIMER_TASK',
  'HADR_WORK_QUEUE','KSOURCE_WAKEUP','LAZYWRITER_SLEEP','LOGMGR_QUEUE','ONDEMAND_TASK_QUEUE',
  'PWAIT_ALL_COMPONENTS_INITIALIZED','QDS_PERSIST_TASK_MAIN_LOOP_SLEEP','QDS_SHUTDOWN_QUEUE',
  'QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP','REQUEST_FOR_DEADLOCK_SEARCH','RESOURCE_QUEUE',
  'SERVER_IDLE_CHECK','SLEEP_BPOOL_FLUSH','SLEEP_DBSTARTUP','SLEEP_DCOMSTARTUP','SLEEP_MASTERDBREADY',
  'SLEEP_MASTERMDREADY','SLEEP_MASTERUPGRADED','SLEEP_MSDBSTARTUP','SLEEP_SYSTEMTASK','SLEEP_TASK',
  'SLEEP_TEMPDBSTARTUP','SNI_HTTP_ACCEPT','SP_SERVER_DIAGNOSTICS_SLEEP','SQLTRACE_BUFFER_FLUSH',
  'SQLTRACE_INCREMENTAL_FLUSH_SLEEP','SQLTRACE_WAIT_ENTRIES','WAIT_FOR_RESULTS','WAITFOR','WAITFOR_TASKSHUTDOWN',
  'WAIT_XTP_HOST_WAIT','WAIT_XTP_OFFLINE_CKPT_NEW_LOG','WAIT_XTP_CKPT_CLOSE','XE_DISPATCHER_JOIN',
  'XE_DISPATCHER_WAIT','XE_TIMER_EVENT')),
r AS (SELECT *, sum(ms) OVER (PARTITION BY server_name, e) AS total,
             row_number() OVER (PARTITION BY server_name, e ORDER BY ms DESC, wait_type) AS wait_rank,
             coalesce(sum(ms) OVER (PARTITION BY server_name, e ORDER BY ms DESC, wait_type
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior FROM k)
SELECT server_name, s AS interval_start, e AS interval_end, wait_type, wait_rank::INT AS wait_rank,
       (sign(ms) * ((abs(ms)::HUGEINT * 200 + 1000) // 2000) / 100)::DECIMAL(16,2) AS wait_s,
       (sign(ms - sig) * ((abs(ms - sig)::HUGEINT * 200 + 1000) // 2000) / 100)::DECIMAL(16,2) AS resource_s,
       (sign(sig) * ((abs(sig)::HUGEINT * 200 + 1000) // 2000) / 100)::DECIMAL(16,2) AS signal_s,
       n AS wait_count,
       ((ms::HUGEINT * 100 * 200 + total) // (2 * total) / 100)::DECIMAL(5,2) AS percentage,
       CASE WHEN n = 0 THEN NULL ELSE (sign(ms) * ((abs(ms)::HUGEINT * 20000 + n * 1000) // (2 * n * 1000)) / 10000) END::DECIMAL(16,4) AS avg_wait_s,
       CASE WHEN n = 0 THEN NULL ELSE (sign(ms - sig) * ((abs(ms - sig)::HUGEINT * 20000 + n * 1000) // (2 * n * 1000)) / 10000) END::DECIMAL(16,4) AS avg_res_s,
       CASE WHEN n = 0 THEN NULL ELSE (sign(sig) * ((abs(sig)::HUGEINT * 20000 + n * 1000) // (2 * n * 1000)) / 10000) END::DECIMAL(16,4) AS avg_sig_s
FROM r WHERE prior * 100 < total * 95
