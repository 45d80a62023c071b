"""Lists of benign (idle, background) wait types that wait reports leave out.

Three lists are in use, as published with the classic wait-statistics scripts: a 67-name list for
the since-restart Pareto report, a 61-name list for the interval Pareto report and a 28-name
"ignorable" list for the top-waits and sampling reports. Names match exactly.
"""

from pyspark.sql import functions as F

# Benign waits of the since-restart Pareto report (67 names).
BENIGN_WAITS_SINCE_RESTART = [
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR", "BROKER_TASK_STOP",
    "BROKER_TO_FLUSH", "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE", "CHKPT",
    "CLR_AUTO_EVENT", "CLR_MANUAL_EVENT", "CLR_SEMAPHORE",
    "DBMIRROR_DBM_EVENT", "DBMIRROR_EVENTS_QUEUE", "DBMIRROR_WORKER_QUEUE",
    "DBMIRRORING_CMD", "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE", "EXECSYNC",
    "FSAGENT", "FT_IFTS_SCHEDULER_IDLE_WAIT", "FT_IFTSHC_MUTEX",
    "HADR_CLUSAPI_CALL", "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "HADR_LOGCAPTURE_WAIT",
    "HADR_NOTIFICATION_DEQUEUE", "HADR_TIMER_TASK", "HADR_WORK_QUEUE",
    "KSOURCE_WAKEUP", "LAZYWRITER_SLEEP", "LOGMGR_QUEUE", "MEMORY_ALLOCATION_EXT",
    "ONDEMAND_TASK_QUEUE", "PREEMPTIVE_XE_GETTARGETSTATE",
    "PWAIT_ALL_COMPONENTS_INITIALIZED", "PWAIT_DIRECTLOGCONSUMER_GETNEXT",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP", "QDS_ASYNC_QUEUE",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP", "QDS_SHUTDOWN_QUEUE",
    "REDO_THREAD_PENDING_WORK", "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK", "SLEEP_BPOOL_FLUSH", "SLEEP_DBSTARTUP", "SLEEP_DCOMSTARTUP",
    "SLEEP_MASTERDBREADY", "SLEEP_MASTERMDREADY", "SLEEP_MASTERUPGRADED",
    "SLEEP_MSDBSTARTUP", "SLEEP_SYSTEMTASK", "SLEEP_TASK", "SLEEP_TEMPDBSTARTUP",
    "SNI_HTTP_ACCEPT", "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "SQLTRACE_WAIT_ENTRIES", "WAIT_FOR_RESULTS",
    "WAITFOR", "WAITFOR_TASKSHUTDOWN", "WAIT_XTP_RECOVERY", "WAIT_XTP_HOST_WAIT",
    "WAIT_XTP_OFFLINE_CKPT_NEW_LOG", "WAIT_XTP_CKPT_CLOSE", "XE_DISPATCHER_JOIN",
    "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
]

# Benign waits of the interval Pareto report (61 names).
BENIGN_WAITS_INTERVAL = [
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR",
    "BROKER_TASK_STOP", "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE",
    "CHKPT", "CLR_AUTO_EVENT",
    "CLR_MANUAL_EVENT", "CLR_SEMAPHORE",
    "DBMIRROR_DBM_EVENT", "DBMIRROR_EVENTS_QUEUE",
    "DBMIRROR_WORKER_QUEUE", "DBMIRRORING_CMD",
    "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE",
    "EXECSYNC", "FSAGENT",
    "FT_IFTS_SCHEDULER_IDLE_WAIT", "FT_IFTSHC_MUTEX",
    "HADR_CLUSAPI_CALL", "HADR_FILESTREAM_IOMGR_IOCOMPLETION",
    "HADR_LOGCAPTURE_WAIT", "HADR_NOTIFICATION_DEQUEUE",
    "HADR_TIMER_TASK", "HADR_WORK_QUEUE",
    "KSOURCE_WAKEUP", "LAZYWRITER_SLEEP",
    "LOGMGR_QUEUE", "ONDEMAND_TASK_QUEUE",
    "PWAIT_ALL_COMPONENTS_INITIALIZED",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
    "QDS_SHUTDOWN_QUEUE",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP",
    "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK", "SLEEP_BPOOL_FLUSH",
    "SLEEP_DBSTARTUP", "SLEEP_DCOMSTARTUP",
    "SLEEP_MASTERDBREADY", "SLEEP_MASTERMDREADY",
    "SLEEP_MASTERUPGRADED", "SLEEP_MSDBSTARTUP",
    "SLEEP_SYSTEMTASK", "SLEEP_TASK",
    "SLEEP_TEMPDBSTARTUP", "SNI_HTTP_ACCEPT",
    "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "SQLTRACE_WAIT_ENTRIES", "WAIT_FOR_RESULTS",
    "WAITFOR", "WAITFOR_TASKSHUTDOWN",
    "WAIT_XTP_HOST_WAIT", "WAIT_XTP_OFFLINE_CKPT_NEW_LOG",
    "WAIT_XTP_CKPT_CLOSE", "XE_DISPATCHER_JOIN",
    "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
]

# Ignorable waits of the top-waits and sampling reports (28 names).
IGNORABLE_WAITS = [
    "REQUEST_FOR_DEADLOCK_SEARCH", "SQLTRACE_INCREMENTAL_FLUSH_SLEEP", "SQLTRACE_BUFFER_FLUSH",
    "LAZYWRITER_SLEEP", "XE_TIMER_EVENT", "XE_DISPATCHER_WAIT", "FT_IFTS_SCHEDULER_IDLE_WAIT",
    "LOGMGR_QUEUE", "CHECKPOINT_QUEUE", "BROKER_TO_FLUSH", "BROKER_TASK_STOP",
    "BROKER_EVENTHANDLER", "SLEEP_TASK", "WAITFOR", "DBMIRROR_DBM_MUTEX",
    "DBMIRROR_EVENTS_QUEUE", "DBMIRRORING_CMD", "DISPATCHER_QUEUE_SEMAPHORE",
    "BROKER_RECEIVE_WAITFOR", "CLR_AUTO_EVENT", "DIRTY_PAGE_POLL",
    "HADR_FILESTREAM_IOMGR_IOCOMPLETION", "ONDEMAND_TASK_QUEUE", "FT_IFTSHC_MUTEX",
    "CLR_MANUAL_EVENT", "SP_SERVER_DIAGNOSTICS_SLEEP",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP", "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
]

# A wait that accrues like a clock while the server runs; its total tells when counters restarted.
CLOCK_LIKE_WAIT = "SQLTRACE_INCREMENTAL_FLUSH_SLEEP"


# Wait categories of wait types, by name prefix or exact name, as the query store groups them.
WAIT_CATEGORIES = [
    ("SOS_SCHEDULER_YIELD", "CPU"), ("THREADPOOL", "Worker Thread"), ("LCK_M_", "Lock"), ("LATCH_", "Latch"),
    ("PAGELATCH_", "Buffer Latch"), ("PAGEIOLATCH_", "Buffer IO"), ("RESOURCE_SEMAPHORE_QUERY_COMPILE", "Compilation"),
    ("CLR", "SQL CLR"), ("DBMIRROR", "Mirroring"), ("XACT", "Transaction"), ("DTC", "Transaction"),
    ("TRAN_MARKLATCH_", "Transaction"), ("MSQL_XACT_", "Transaction"), ("TRANSACTION_MUTEX", "Transaction"),
    ("SLEEP_", "Idle"), ("LAZYWRITER_SLEEP", "Idle"), ("SQLTRACE_", "Tracing"), ("TRACEWRITE", "Tracing"),
    ("FT_", "Full Text Search"), ("ASYNC_IO_COMPLETION", "Other Disk IO"), ("IO_COMPLETION", "Other Disk IO"),
    ("BACKUPIO", "Other Disk IO"), ("WRITE_COMPLETION", "Other Disk IO"), ("HADR_", "Replication"),
    ("LOGMGR", "Tran Log IO"), ("WRITELOG", "Tran Log IO"), ("LOG_RATE_GOVERNOR", "Log Rate Governor"),
    ("ASYNC_NETWORK_IO", "Network IO"), ("NET_WAITFOR_PACKET", "Network IO"), ("CXPACKET", "Parallelism"),
    ("CXCONSUMER", "Parallelism"), ("EXCHANGE", "Parallelism"), ("RESOURCE_SEMAPHORE", "Memory"),
    ("CMEMTHREAD", "Memory"), ("WAITFOR", "User Wait"), ("BROKER_", "Service Broker"),
    ("PREEMPTIVE_", "Preemptive"),
]


def wait_category(wait_type):
    """The query-store wait category of a wait type ('Other' when unknown); the first match wins."""
    c = F.col(wait_type) if isinstance(wait_type, str) else wait_type
    expr = None
    for prefix, cat in WAIT_CATEGORIES:
        cond = c.startswith(prefix)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return expr.otherwise(F.lit("Other"))
