-- Waits between each server's two latest snapshots, types in both, count grew.
WITH w AS (SELECT DISTINCT ON (server_name, collected_at, wait_type) * FROM wait_snapshots),
t AS (SELECT server_name, collected_at, row_number() OVER (PARTITION BY server_name ORDER BY collected_at DESC) rn
      FROM (SELECT DISTINCT server_name, collected_at FROM w)),
p AS (SELECT a.server_name, a.collected_at AS t2, b.collected_at AS t1 FROM t a JOIN t b
      ON a.server_name = b.server_name AND a.rn = 1 AND b.rn = 2),
j AS (SELECT p.server_name, p.t2, p.t1, x.wait_type, x.wait_time_ms - y.wait_time_ms AS dw,
             x.waiting_tasks_count - y.waiting_tasks_count AS dc
      FROM p JOIN w x ON x.server_name = p.server_name AND x.collected_at = p.t2
      JOIN w y ON y.server_name = p.server_name AND y.collected_at = p.t1 AND y.wait_type = x.wait_type
      WHERE x.wait_type NOT IN ('REQUEST_FOR_DEADLOCK_SEARCH','SQLTRACE_INCREMENTAL_FLUSH_SLEEP','SQLTRACE_BUFFER_FLUSH',
        'LAZYWRITER_SLEEP','XE_TIMER_EVENT','XE_DISPATCHER_WAIT','FT_IFTS_SCHEDULER_IDLE_WAIT','LOGMGR_QUEUE',
        'CHECKPOINT_QUEUE','BROKER_TO_FLUSH','BROKER_TASK_STOP','BROKER_EVENTHANDLER','SLEEP_TASK','WAITFOR',
        'DBMIRROR_DBM_MUTEX','DBMIRROR_EVENTS_QUEUE','DBMIRRORING_CMD','DISPATCHER_QUEUE_SEMAPHORE',
        'BROKER_RECEIVE_WAITFOR','CLR_AUTO_EVENT','DIRTY_PAGE_POLL','HADR_FILESTREAM_IOMGR_IOCOMPLETION',
        'ONDEMAND_TASK_QUEUE','FT_IFTSHC_MUTEX','CLR_MANUAL_EVENT','SP_SERVER_DIAGNOSTICS_SLEEP',
        'QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP','QDS_PERSIST_TASK_MAIN_LOOP_SLEEP'))
SELECT server_name, t2 AS second_sample_time, date_diff('second', t1, t2)::BIGINT AS sample_seconds, wait_type,
       (sign(dw) * ((abs(dw)::HUGEINT * 20 + 1000) // 2000) / 10)::DECIMAL(12,1) AS wait_time_s,
       dc AS number_of_waits,
       (sign(dw) * ((abs(dw)::HUGEINT * 20 + dc) // (2 * dc)) / 10)::DECIMAL(12,1) AS avg_ms_per_wait
FROM j WHERE dc > 0
