-- Per server, day and wait category: wait time, signal time and waits accrued between snapshots.
WITH w AS (SELECT DISTINCT ON (server_name, collected_at, wait_type) * FROM wait_snapshots),
t AS (SELECT DISTINCT server_name, collected_at FROM w),
p AS (SELECT server_name, collected_at AS interval_end,
             lag(collected_at) OVER (PARTITION BY server_name ORDER BY collected_at) AS interval_start FROM t),
j AS (
  SELECT p.server_name, p.interval_start, p.interval_end, c.wait_type,
         c.waiting_tasks_count AS c1, c.wait_time_ms AS c2, c.signal_wait_time_ms AS c3,
         o.waiting_tasks_count AS o1, o.wait_time_ms AS o2, o.signal_wait_time_ms AS o3,
         o.wait_type IS NULL AS is_new
  FROM p JOIN w c ON c.server_name = p.server_name AND c.collected_at = p.interval_end
  LEFT JOIN w o ON o.server_name = p.server_name AND o.collected_at = p.interval_start AND o.wait_type = c.wait_type
  WHERE p.interval_start IS NOT NULL),
d AS (
SELECT server_name, interval_start, interval_end, wait_type,
       CASE WHEN is_new OR r THEN c1 ELSE c1 - o1 END AS waiting_tasks_delta,
       CASE WHEN is_new OR r THEN c2 ELSE c2 - o2 END AS wait_time_ms_delta,
       CASE WHEN is_new OR r THEN c3 ELSE c3 - o3 END AS signal_wait_time_ms_delta,
       is_new, r AS was_reset
FROM (SELECT *, (NOT is_new AND (c1 < o1 OR c2 < o2 OR c3 < o3)) AS r FROM j)
)
SELECT server_name, CAST(interval_end AS DATE) AS day, CASE WHEN starts_with(wait_type, 'SOS_SCHEDULER_YIELD') THEN 'CPU' WHEN starts_with(wait_type, 'THREADPOOL') THEN 'Worker Thread' WHEN starts_with(wait_type, 'LCK_M_') THEN 'Lock' WHEN starts_with(wait_type, 'LATCH_') THEN 'Latch' WHEN starts_with(wait_type, 'PAGELATCH_') THEN 'Buffer Latch' WHEN starts_with(wait_type, 'PAGEIOLATCH_') THEN 'Buffer IO' WHEN starts_with(wait_type, 'RESOURCE_SEMAPHORE_QUERY_COMPILE') THEN 'Compilation' WHEN starts_with(wait_type, 'CLR') THEN 'SQL CLR' WHEN starts_with(wait_type, 'DBMIRROR') THEN 'Mirroring' WHEN starts_with(wait_type, 'XACT') THEN 'Transaction' WHEN starts_with(wait_type, 'DTC') THEN 'Transaction' WHEN starts_with(wait_type, 'TRAN_MARKLATCH_') THEN 'Transaction' WHEN starts_with(wait_type, 'MSQL_XACT_') THEN 'Transaction' WHEN starts_with(wait_type, 'TRANSACTION_MUTEX') THEN 'Transaction' WHEN starts_with(wait_type, 'SLEEP_') THEN 'Idle' WHEN starts_with(wait_type, 'LAZYWRITER_SLEEP') THEN 'Idle' WHEN starts_with(wait_type, 'SQLTRACE_') THEN 'Tracing' WHEN starts_with(wait_type, 'TRACEWRITE') THEN 'Tracing' WHEN starts_with(wait_type, 'FT_') THEN 'Full Text Search' WHEN starts_with(wait_type, 'ASYNC_IO_COMPLETION') THEN 'Other Disk IO' WHEN starts_with(wait_type, 'IO_COMPLETION') THEN 'Other Disk IO' WHEN starts_with(wait_type, 'BACKUPIO') THEN 'Other Disk IO' WHEN starts_with(wait_type, 'WRITE_COMPLETION') THEN 'Other Disk IO' WHEN starts_with(wait_type, 'HADR_') THEN 'Replication' WHEN starts_with(wait_type, 'LOGMGR') THEN 'Tran Log IO' WHEN starts_with(wait_type, 'WRITELOG') THEN 'Tran Log IO' WHEN starts_with(wait_type, 'LOG_RATE_GOVERNOR') THEN 'Log Rate Governor' WHEN starts_with(wait_type, 'ASYNC_NETWORK_IO') THEN 'Network IO' WHEN starts_with(wait_type, 'NET_WAITFOR_PACKET') THEN 'Network IO' WHEN starts_with(wait_type, 'CXPACKET') THEN 'Parallelism' WHEN starts_with(wait_type, 'CXCONSUMER') THEN 'Parallelism' WHEN starts_with(wait_type, 'EXCHANGE') THEN 'Parallelism' WHEN starts_with(wait_type, 'RESOURCE_SEMAPHORE') THEN 'Memory' WHEN starts_with(wait_type, 'CMEMTHREAD') THEN 'Memory' WHEN starts_with(wait_type, 'WAITFOR') THEN 'User Wait' WHEN starts_with(wait_type, 'BROKER_') THEN 'Service Broker' WHEN starts_with(wait_type, 'PREEMPTIVE_') THEN 'Preemptive' ELSE 'Other' END AS wait_category,
       sum(wait_time_ms_delta)::BIGINT AS wait_time_ms, sum(signal_wait_time_ms_delta)::BIGINT AS signal_wait_time_ms,
       sum(waiting_tasks_delta)::BIGINT AS waits
FROM d WHERE wait_type NOT IN ('BROKER_EVENTHANDLER', 'BROKER_RECEIVE_WAITFOR', 'BROKER_TASK_STOP', 'BROKER_TO_FLUSH', 'BROKER_TRANSMITTER', 'CHECKPOINT_QUEUE', 'CHKPT', 'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT', 'CLR_SEMAPHORE', 'DBMIRROR_DBM_EVENT', 'DBMIRROR_EVENTS_QUEUE', 'DBMIRROR_WORKER_QUEUE', 'DBMIRRORING_CMD', 'DIRTY_PAGE_POLL', 'DISPATCHER_QUEUE_SEMAPHORE', 'EXECSYNC', 'FSAGENT', 'FT_IFTS_SCHEDULER_IDLE_WAIT', 'FT_IFTSHC_MUTEX', 'HADR_CLUSAPI_CALL', 'HADR_FILESTREAM_IOMGR_IOCOMPLETION', 'HADR_LOGCAPTURE_WAIT', 'HADR_NOTIFICATION_DEQUEUE', 'HADR_TIMER_TASK', 'HADR_WORK_QUEUE', 'KSOURCE_WAKEUP', 'LAZYWRITER_SLEEP', 'LOGMGR_QUEUE', 'MEMORY_ALLOCATION_EXT', 'ONDEMAND_TASK_QUEUE', 'PREEMPTIVE_XE_GETTARGETSTATE', 'PWAIT_ALL_COMPONENTS_INITIALIZED', 'PWAIT_DIRECTLOGCONSUMER_GETNEXT', 'QDS_PERSIST_TASK_MAIN_LOOP_SLEEP', 'QDS_ASYNC_QUEUE', 'QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP', 'QDS_SHUTDOWN_QUEUE', 'REDO_THREAD_PENDING_WORK', 'REQUEST_FOR_DEADLOCK_SEARCH', 'RESOURCE_QUEUE', 'SERVER_IDLE_CHECK', 'SLEEP_BPOOL_FLUSH', 'SLEEP_DBSTARTUP', 'SLEEP_DCOMSTARTUP', 'SLEEP_MASTERDBREADY', 'SLEEP_MASTERMDREADY', 'SLEEP_MASTERUPGRADED', 'SLEEP_MSDBSTARTUP', 'SLEEP_SYSTEMTASK', 'SLEEP_TASK', 'SLEEP_TEMPDBSTARTUP', 'SNI_HTTP_ACCEPT', 'SP_SERVER_DIAGNOSTICS_SLEEP', 'SQLTRACE_BUFFER_FLUSH', 'SQLTRACE_INCREMENTAL_FLUSH_SLEEP', 'SQLTRACE_WAIT_ENTRIES', 'WAIT_FOR_RESULTS', 'WAITFOR', 'WAITFOR_TASKSHUTDOWN', 'WAIT_XTP_RECOVERY', 'WAIT_XTP_HOST_WAIT', 'WAIT_XTP_OFFLINE_CKPT_NEW_LOG', 'WAIT_XTP_CKPT_CLOSE', 'XE_DISPATCHER_JOIN', 'XE_DISPATCHER_WAIT', 'XE_TIMER_EVENT')
GROUP BY ALL
