-- Waits since restart from each server's latest snapshot, benign and unused types removed,
-- kept while the share of higher-ranked waits is under 95 percent; exact half-away rounding.
WITH w AS (SELECT DISTINCT ON (server_name, collected_at, wait_type) * FROM wait_snapshots
           WHERE collected_at <= TIMESTAMP '2026-12-01 00:00:00'),
l AS (SELECT w.* FROM w JOIN (SELECT server_name, max(collected_at) m FROM w GROUP BY 1) x
      ON w.server_name = x.server_name AND w.collected_at = x.m),
k AS (SELECT * FROM l WHERE waiting_tasks_count > 0 AND wait_type NOT IN (
  'BROKER_EVENTHANDLER','BROKER_RECEIVE_WAITFOR','BROKER_TASK_STOP','BROKER_TO_FLUSH','BROKER_TRANSMITTER',
  'CHECKPOINT_QUEUE','CHKPT','CLR_AUTO_EVENT','CLR_MANUAL_EVENT','CLR_SEMAPHORE','DBMIRROR_DBM_EVENT',
  'DBMIRROR_EVENTS_QUEUE','DBMIRROR_WORKER_QUEUE','DBMIRRORING_CMD','DIRTY_PAGE_POLL',
  'DISPATCHER_QUEUE_SEMAPHORE','EXECSYNC','FSAGENT','FT_IFTS_SCHEDULER_IDLE_WAIT','FT_IFTSHC_MUTEX',
  'HADR_CLUSAPI_CALL','HADR_FILESTREAM_IOMGR_IOCOMPLETION','HADR_LOGCAPTURE_WAIT','HADR_NOTIFICATION_DEQUEUE',
  'HADR_TIMER_TASK','HADR_WORK_QUEUE','KSOURCE_WAKEUP','LAZYWRITER_SLEEP','LOGMGR_QUEUE',
  'MEMORY_ALLOCATION_EXT','ONDEMAND_TASK_QUEUE','PREEMPTIVE_XE_GETTARGETSTATE',
  'PWAIT_ALL_COMPONENTS_INITIALIZED','PWAIT_DIRECTLOGCONSUMER_GETNEXT','QDS_PERSIST_TASK_MAIN_LOOP_SLEEP',
  'QDS_ASYNC_QUEUE','QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP','QDS_SHUTDOWN_QUEUE',
  'REDO_THREAD_PENDING_WORK','REQUEST_FOR_DEADLOCK_SEARCH','RESOURCE_QUEUE','SERVER_IDLE_CHECK',
  'SLEEP_BPOOL_FLUSH','SLEEP_DBSTARTUP','SLEEP_DCOMSTARTUP','SLEEP_MASTERDBREADY','SLEEP_MASTERMDREADY',
  'SLEEP_MASTERUPGRADED','SLEEP_MSDBSTARTUP','SLEEP_SYSTEMTASK','SLEEP_TASK','SLEEP_TEMPDBSTARTUP',
  'SNI_HTTP_ACCEPT','SP_SERVER_DIAGNOSTICS_SLEEP','SQLTRACE_BUFFER_FLUSH','SQLTRACE_INCREMENTAL_FLUSH_SLEEP',
  'SQLTRACE_WAIT_ENTRIES','WAIT_FOR_RESULTS','WAITFOR','WAITFOR_TASKSHUTDOWN','WAIT_XTP_RECOVERY',
  'WAIT_XTP_HOST_WAIT','WAIT_XTP_OFFLINE_CKPT_NEW_LOG','WAIT_XTP_CKPT_CLOSE','XE_DISPATCHER_JOIN',
  'XE_DISPATCHER_WAIT','XE_TIMER_EVENT')),
r AS (SELECT *, sum(wait_time_ms) OVER (PARTITION BY server_name) AS total,
             row_number() OVER (PARTITION BY server_name ORDER BY wait_time_ms DESC, wait_type) AS wait_rank,
             coalesce(sum(wait_time_ms) OVER (PARTITION BY server_name ORDER BY wait_time_ms DESC, wait_type
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
      FROM k)
SELECT server_name, wait_type, wait_rank::INT AS wait_rank,
       ((wait_time_ms::HUGEINT * 200 + 1000) // 2000 / 100)::DECIMAL(16,2) AS wait_s,
       (((wait_time_ms - signal_wait_time_ms)::HUGEINT * 200 + 1000) // 2000 / 100)::DECIMAL(16,2) AS resource_s,
       ((signal_wait_time_ms::HUGEINT * 200 + 1000) // 2000 / 100)::DECIMAL(16,2) AS signal_s,
       waiting_tasks_count AS wait_count,
       ((wait_time_ms::HUGEINT * 100 * 200 + total) // (2 * total) / 100)::DECIMAL(5,2) AS percentage,
       ((wait_time_ms::HUGEINT * 20000 + waiting_tasks_count * 1000) // (2 * waiting_tasks_count * 1000) / 10000)::DECIMAL(16,4) AS avg_wait_s,
       (((wait_time_ms - signal_wait_time_ms)::HUGEINT * 20000 + waiting_tasks_count * 1000) // (2 * waiting_tasks_count * 1000) / 10000)::DECIMAL(16,4) AS avg_res_s,
       ((signal_wait_time_ms::HUGEINT * 20000 + waiting_tasks_count * 1000) // (2 * waiting_tasks_count * 1000) / 10000)::DECIMAL(16,4) AS avg_sig_s
FROM r WHERE prior * 100 < total * 95
