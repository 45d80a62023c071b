-- Top 25 waits per server in the latest snapshot, without the 28 ignorable waits.
WITH w AS (SELECT DISTINCT ON (server_name, collected_at, wait_type) * FROM wait_snapshots
           WHERE collected_at <= TIMESTAMP '2026-12-01 00:00:00'),
l AS (SELECT w.* FROM w JOIN (SELECT server_name, max(collected_at) m FROM w GROUP BY 1) x
      ON w.server_name = x.server_name AND w.collected_at = x.m
      WHERE wait_type NOT IN ('REQUEST_FOR_DEADLOCK_SEARCH','SQLTRACE_INCREMENTAL_FLUSH_SLEEP','SQLTRACE_BUFFER_FLUSH',
        'LAZYWRITER_SLEEP','XE_TIMER_EVENT','XE_DISPATCHER_WAIT','FT_IFTS_SCHEDULER_IDLE_WAIT','LOGMGR_QUEUE',
        'CHECKPOINT_QUEUE','BROKER_TO_FLUSH','BROKER_TASK_STOP','BROKER_EVENTHANDLER','SLEEP_TASK','WAITFOR',
        'DBMIRROR_DBM_MUTEX','DBMIRROR_EVENTS_QUEUE','DBMIRRORING_CMD','DISPATCHER_QUEUE_SEMAPHORE',
        'BROKER_RECEIVE_WAITFOR','CLR_AUTO_EVENT','DIRTY_PAGE_POLL','HADR_FILESTREAM_IOMGR_IOCOMPLETION',
        'ONDEMAND_TASK_QUEUE','FT_IFTSHC_MUTEX','CLR_MANUAL_EVENT','SP_SERVER_DIAGNOSTICS_SLEEP',
        'QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP','QDS_PERSIST_TASK_MAIN_LOOP_SLEEP')),
r AS (SELECT *, sum(wait_time_ms) OVER (PARTITION BY server_name) AS total,
             row_number() OVER (PARTITION BY server_name ORDER BY wait_time_ms DESC, wait_type) AS rn FROM l)
SELECT server_name, wait_type, wait_time_ms AS sum_wait_time_ms,
       CASE WHEN total = 0 THEN NULL ELSE ((wait_time_ms::HUGEINT * 1000 * 2 + total) // (2 * total) / 10)::DECIMAL(12,1) END AS pct_wait_time,
       waiting_tasks_count AS sum_waiting_tasks,
       CASE WHEN waiting_tasks_count = 0 THEN 0 ELSE ((wait_time_ms::HUGEINT * 20 + waiting_tasks_count) // (2 * waiting_tasks_count) / 10) END::DECIMAL(12,1) AS avg_wait_time_ms
FROM r WHERE rn <= 25
