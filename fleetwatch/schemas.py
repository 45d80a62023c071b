"""Declared schemas of every input table; inputs are never read with an inferred schema."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

S, I, L, D, B = StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()
TS, TZ = TimestampNTZType(), TimestampType()


def _struct(*cols):
    return StructType([StructField(n, t, True) for n, t in cols])


def _rows(*cols):
    return ArrayType(_struct(*cols))


FLEET_SERVERS = _struct(
    ("server_name", S), ("environment", S), ("product_version", S), ("edition", S),
    ("cpu_count", I), ("memory_mb", L), ("start_time", TS), ("collected_at", TS),
)

DB_CATALOG = _struct(
    ("server_name", S), ("database_id", I), ("name", S), ("state_desc", S),
    ("recovery_model_desc", S), ("compatibility_level", I), ("create_date", TS),
    ("is_read_only", B), ("collected_at", TS),
)

WAIT_SNAPSHOTS = _struct(
    ("server_name", S), ("collected_at", TS), ("wait_type", S), ("waiting_tasks_count", L),
    ("wait_time_ms", L), ("max_wait_time_ms", L), ("signal_wait_time_ms", L),
)

FILE_IO_SNAPSHOTS = _struct(
    ("server_name", S), ("collected_at", TS), ("database_id", I), ("file_id", I),
    ("file_type", S), ("physical_name", S), ("sample_ms", L), ("num_of_reads", L),
    ("num_of_bytes_read", L), ("io_stall_read_ms", L), ("num_of_writes", L),
    ("num_of_bytes_written", L), ("io_stall_write_ms", L), ("io_stall", L),
    ("size_on_disk_bytes", L),
)

QUERY_STAT_SNAPSHOTS = _struct(
    ("server_name", S), ("collected_at", TS), ("sql_handle", S), ("plan_handle", S),
    ("query_hash", S), ("query_plan_hash", S), ("database_id", I), ("object_id", I),
    ("statement_start_offset", I), ("statement_end_offset", I), ("creation_time", TS),
    ("last_execution_time", TS), ("execution_count", L), ("plan_generation_num", L),
    ("total_worker_time", L), ("total_elapsed_time", L), ("total_logical_reads", L),
    ("total_physical_reads", L), ("total_logical_writes", L), ("total_clr_time", L),
    ("max_logical_reads", L), ("max_logical_writes", L), ("batch_text", S),
)

PLAN_CACHE = _struct(
    ("server_name", S), ("collected_at", TS), ("plan_handle", S), ("objtype", S),
    ("cacheobjtype", S), ("usecounts", L), ("refcounts", L), ("size_in_bytes", L),
    ("database_id", I), ("object_id", I), ("query_plan", S),
)

XE_EVENTS = _struct(
    ("server_name", S), ("file_name", S), ("file_offset", L), ("event_name", S),
    ("event_time", TZ), ("event_data", S),
)

CPU_RING_BUFFER = _struct(
    ("server_name", S), ("collected_at", TS), ("ring_buffer_type", S), ("record_id", L),
    ("timestamp_ticks", L), ("ms_ticks", L), ("record", S),
)

BACKUP_HISTORY = _struct(
    ("backup_set_id", L), ("media_set_id", L), ("server_name", S), ("database_name", S),
    ("type", S), ("backup_start_date", TS), ("backup_finish_date", TS), ("expiration_date", TS),
    ("backup_size", L), ("compressed_backup_size", L), ("is_copy_only", B), ("is_damaged", B),
    ("has_backup_checksums", B), ("key_algorithm", S), ("encryptor_type", S), ("user_name", S),
    ("recovery_model", S), ("device_type", I), ("family_sequence_number", I),
    ("physical_device_name", S),
)

JOB_HISTORY = _struct(
    ("instance_id", L), ("server_name", S), ("job_id", S), ("job_name", S), ("job_enabled", B),
    ("step_id", I), ("step_name", S), ("run_status", I), ("run_date", I), ("run_time", I),
    ("run_duration", I), ("retries_attempted", I), ("message", S),
)

ERROR_LOG_LINES = _struct(
    ("server_name", S), ("log_date", TS), ("process_info", S), ("text", S), ("log_file", S),
)

INDEX_SNAPSHOTS = _struct(
    ("server_name", S), ("collected_at", TS), ("database_id", I), ("object_id", I),
    ("schema_name", S), ("table_name", S), ("index_id", I), ("index_name", S), ("type_desc", S),
    ("is_unique", B), ("key_columns", ArrayType(S)), ("included_columns", ArrayType(S)),
    ("data_compression", S), ("row_count", L), ("total_pages", L), ("used_pages", L),
    ("data_pages", L), ("user_seeks", L), ("user_scans", L), ("user_lookups", L),
    ("user_updates", L), ("range_scan_count", L), ("singleton_lookup_count", L),
    ("leaf_insert_count", L), ("leaf_update_count", L), ("leaf_delete_count", L),
    ("stats_last_updated", TS), ("modification_counter", L),
)

# Order-entry tables, used by the data-quality and statistics jobs.
LINEITEM = _struct(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
    ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
    ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS),
)
ORDERS = _struct(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
    ("o_orderdate", TS), ("o_orderpriority", S),
)
CUSTOMER = _struct(
    ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S),
)
PART = _struct(
    ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I),
    ("p_retailprice", D),
)
SUPPLIER = _struct(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D))
DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))
PAGES = _struct(("page_id", L), ("url", S), ("html", S))
QUERY_STORE_RUNTIME = _struct(
    ("server_name", S), ("query_id", L), ("plan_id", L), ("database_id", I), ("object_id", I),
    ("interval_start", TS), ("interval_end", TS), ("execution_type", I), ("last_execution_time", TS),
    ("count_executions", L), ("avg_duration", D), ("avg_cpu_time", D), ("avg_logical_io_reads", D),
    ("query_sql_text", S),
    ("query_store_waits", ArrayType(_struct(("wait_category", S), ("total_query_wait_time_ms", L)))),
)

OBJECT_CATALOG = _struct(
    ("server_name", S), ("database_id", I), ("object_id", I), ("schema_name", S), ("object_name", S),
    ("type_desc", S), ("is_ms_shipped", B), ("description", S), ("fulltext_catalog", S),
    ("column_catalog", _rows(("column_id", I), ("column_name", S), ("data_type", S), ("max_length", I),
                             ("is_nullable", B), ("description", S))),
    ("constraint_catalog", _rows(("constraint_name", S), ("kind", S), ("is_disabled", B), ("is_not_trusted", B),
                                 ("is_not_for_replication", B))),
    ("missing_index_stats", _rows(("index_handle", L), ("equality_columns", ArrayType(S)),
                                  ("inequality_columns", ArrayType(S)), ("included_columns", ArrayType(S)),
                                  ("avg_total_user_cost", D), ("avg_user_impact", D), ("user_seeks", L), ("user_scans", L))),
    ("hash_index_stats", _rows(("index_id", I), ("index_name", S), ("total_bucket_count", L), ("empty_bucket_count", L),
                               ("avg_chain_length", L), ("max_chain_length", L))),
    ("compression_estimates", _rows(("index_id", I), ("mode", S), ("sample_current_kb", L), ("sample_requested_kb", L))),
)

SESSION_SAMPLES = _struct(
    ("server_name", S), ("collected_at", TS), ("session_id", I), ("is_user_process", B), ("login_name", S),
    ("host_name", S), ("database_id", I), ("status", S), ("request_start_time", TS), ("cpu_time_ms", L),
    ("elapsed_ms", L), ("plan_handle", S), ("statement_start_offset", I), ("statement_end_offset", I), ("batch_text", S),
    ("session_transactions", _rows(("transaction_id", L), ("database_id", I), ("begin_time", TS), ("transaction_type", I),
                                   ("transaction_state", I), ("log_record_count", L))),
    ("task_waits", _rows(("exec_context_id", I), ("wait_type", S), ("wait_duration_ms", L), ("blocking_session_id", I),
                         ("resource_description", S))),
    ("lock_requests", _rows(("resource_type", S), ("database_id", I), ("object_id", I), ("resource_description", S),
                            ("request_mode", S), ("request_status", S))),
    ("query_profiles", _rows(("node_id", I), ("thread_id", I), ("physical_operator_name", S), ("row_count", L),
                             ("estimate_row_count", L))),
)

# What each server reports at the end of a day. Lists whose elements carry no time describe the current state.
SERVER_REPORTS = _struct(
    ("server_name", S), ("report_time", TS),
    ("database_files", _rows(("database_id", I), ("file_id", I), ("file_type", S), ("logical_name", S),
                             ("physical_name", S), ("filegroup_name", S), ("size_pages", L), ("used_pages", L))),
    ("storage_files", _rows(("path", S), ("size_bytes", L), ("modified_at", TS))),
    ("buffer_pages", _rows(("database_id", I), ("file_id", I), ("page_id", L), ("page_type", S), ("is_modified", B))),
    ("page_map", _rows(("database_id", I), ("file_id", I), ("page_id", L), ("object_id", I), ("index_id", I))),
    ("page_splits", _rows(("event_time", TS), ("database_id", I), ("file_id", I), ("page_id", L))),
    ("trace_events", _rows(("event_class", I), ("database_name", S), ("file_name", S), ("start_time", TS),
                           ("duration_us", L), ("integer_data", L))),
    ("scheduler_samples", _rows(("collected_at", TS), ("scheduler_id", I), ("cpu_id", I), ("current_tasks_count", I),
                                ("runnable_tasks_count", I), ("current_workers_count", I), ("active_workers_count", I),
                                ("work_queue_count", I))),
    ("perf_counters", _rows(("collected_at", TS), ("object_name", S), ("counter_name", S), ("instance_name", S),
                            ("cntr_value", L))),
    ("health_findings", _rows(("check_date", TS), ("finding", S), ("details", S))),
    ("agent_schedules", _rows(("schedule_id", L), ("job_id", S), ("job_name", S), ("enabled", B), ("freq_type", I),
                              ("freq_interval", I), ("freq_subday_type", I), ("freq_subday_interval", I),
                              ("freq_relative_interval", I), ("freq_recurrence_factor", I), ("active_start_date", I),
                              ("active_start_time", I), ("active_end_time", I))),
    ("mail_items", _rows(("mailitem_id", L), ("subject", S), ("recipients", S), ("sent_status", S),
                         ("send_request_date", TS), ("last_mod_date", TS))),
    ("mail_log", _rows(("log_id", L), ("mailitem_id", L), ("log_date", TS), ("description", S))),
    ("health_checks", _rows(("check_id", L), ("check_name", S), ("base_object_type", S), ("check_enabled", B),
                            ("threshold_warning", S), ("threshold_critical", S))),
    ("check_routes", _rows(("check_id", L), ("action_id", I), ("every_failure", B), ("recovery", B),
                           ("repeat_period_minutes", I), ("hourly_limit", I))),
    ("check_results", _rows(("check_id", L), ("check_time", TS), ("check_value", D))),
    ("server_logins", _rows(("login_name", S), ("type_desc", S), ("sid", S), ("is_disabled", B), ("default_database", S),
                            ("is_policy_checked", B), ("is_expiration_checked", B), ("server_roles", ArrayType(S)),
                            ("server_permissions", ArrayType(S)))),
    ("database_principals", _rows(("database_id", I), ("principal_id", I), ("name", S), ("type_desc", S), ("sid", S),
                                  ("authentication_type_desc", S))),
    ("role_members", _rows(("database_id", I), ("role_principal_id", I), ("member_principal_id", I))),
    ("permission_grants", _rows(("database_id", I), ("grantee_principal_id", I), ("grantor_principal_id", I),
                                ("permission_name", S), ("state_desc", S), ("class_desc", S), ("object_id", I),
                                ("column_id", I), ("schema_name", S))),
)

TABLES = {
    "fleet_servers": FLEET_SERVERS,
    "db_catalog": DB_CATALOG,
    "wait_snapshots": WAIT_SNAPSHOTS,
    "file_io_snapshots": FILE_IO_SNAPSHOTS,
    "query_stat_snapshots": QUERY_STAT_SNAPSHOTS,
    "plan_cache": PLAN_CACHE,
    "xe_events": XE_EVENTS,
    "cpu_ring_buffer": CPU_RING_BUFFER,
    "backup_history": BACKUP_HISTORY,
    "job_history": JOB_HISTORY,
    "error_log_lines": ERROR_LOG_LINES,
    "index_snapshots": INDEX_SNAPSHOTS,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "customer": CUSTOMER,
    "part": PART,
    "supplier": SUPPLIER,
    "documents": DOCUMENTS,
    "pages": PAGES,
    "query_store_runtime": QUERY_STORE_RUNTIME,
    "object_catalog": OBJECT_CATALOG,
    "session_samples": SESSION_SAMPLES,
    "server_reports": SERVER_REPORTS,
}
