"""What sessions were doing when they were sampled: requests, transactions, waits, locks and progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.codes import decode
from fleetwatch.functions.text import statement_text
from fleetwatch.functions.wait_lists import IGNORABLE_WAITS
from fleetwatch.operators.nested import elements, valid_at
from fleetwatch.plans.showplan import plan_operator_rows
from fleetwatch.sources.tables import read_table

SAMPLE = ["server_name", "collected_at"]
SESSION = [*SAMPLE, "session_id"]

TRANSACTION_TYPES = {1: "read/write", 2: "read-only", 3: "system", 4: "distributed"}
TRANSACTION_STATES = {0: "not initialized", 1: "initialized, not started", 2: "active", 3: "ended", 4: "commit initiated",
                      5: "prepared", 6: "committed", 7: "rolling back", 8: "rolled back"}


def _sessions(samples: DataFrame, *columns: str) -> DataFrame:
    """Each sampled session once, with ``columns`` and the statement it was running (NULL when idle)."""
    text = statement_text("batch_text", "statement_start_offset", "statement_end_offset")
    return samples.dropDuplicates(SESSION).select(*SESSION, *columns, text.alias("statement"))


def running_requests(samples: DataFrame, plans: DataFrame) -> DataFrame:
    """Requests that were running when sampled, those with the most CPU time first.

    A request seen in several samples is shown once, as last seen, with its statement cut out of the batch
    and the plan that was cached at that time (the first one cached later if none was)."""
    columns = ["is_user_process", "login_name", "host_name", "database_id", "status", "request_start_time", "cpu_time_ms",
               "elapsed_ms", "plan_handle"]
    running = _sessions(samples.where(F.col("request_start_time").isNotNull()), *columns)
    request = ["server_name", "session_id", "request_start_time"]
    last = running.groupBy(*request).agg(F.max("collected_at").alias("collected_at"))
    once = running.join(last, [*request, "collected_at"], "left_semi")
    cached = plans.where(F.col("query_plan").isNotNull()).withColumnRenamed("collected_at", "cached_at")
    full = valid_at(once, cached, ["server_name", "plan_handle"], "collected_at", "cached_at", ["query_plan"])
    return full.select(*SESSION, *columns, "statement", "query_plan").orderBy(F.col("cpu_time_ms").desc_nulls_last(), *SESSION)


def open_transactions(samples: DataFrame, databases: DataFrame, gap: str = "30 days") -> DataFrame:
    """Transactions that were open in a server's newest sample, oldest first.

    Sightings of one transaction in samples less than ``gap`` apart are one life span: when it began, was
    first and last seen, its age then, the log records it had written and how many it added since the
    first sighting. An idle session's last statement is the one it ran when seen before, if any. A
    transaction id that a server uses again for another start time is another transaction."""
    seen = elements(samples, "session_transactions", SESSION).join(
        _sessions(samples, "login_name", "host_name", "status"), SESSION)
    key = ["server_name", "session_id", "transaction_id", "database_id", "begin_time"]
    newest = lambda c: F.max_by(c, "collected_at").alias(c)
    spans = seen.groupBy(*key, F.session_window("collected_at", gap).alias("_span")).agg(
        F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"),
        F.count_distinct("collected_at").alias("sightings"), *[newest(c) for c in ("login_name", "host_name", "status")],
        newest("transaction_type"), newest("transaction_state"), newest("log_record_count"),
        F.min_by("log_record_count", "collected_at").alias("_first_records"),
        F.max_by("statement", F.when(F.col("statement").isNotNull(), F.col("collected_at"))).alias("last_statement"))
    current = samples.groupBy("server_name").agg(F.max("collected_at").alias("last_seen"))
    names = databases.groupBy("server_name", "database_id").agg(F.max("name").alias("database_name"))
    spans = spans.join(current, ["server_name", "last_seen"], "left_semi").join(names, ["server_name", "database_id"], "left")
    return spans.select(
        "server_name", "session_id", "login_name", "host_name", "status", "transaction_id", "database_id", "database_name",
        "begin_time", F.timestamp_diff("SECOND", F.col("begin_time"), F.col("last_seen")).alias("age_seconds"), "first_seen",
        "last_seen", "sightings", decode("transaction_type", TRANSACTION_TYPES, "unknown").alias("transaction_type"),
        decode("transaction_state", TRANSACTION_STATES, "unknown").alias("transaction_state"), "log_record_count",
        (F.col("log_record_count") - F.col("_first_records")).alias("log_records_added"), "last_statement",
    ).orderBy("begin_time", "server_name", "session_id", "transaction_id", "database_id")


def _ancestors(operators: DataFrame) -> DataFrame:
    """Per plan, operator and operator at or above it: node_id, ancestor_id. Each plan's tree is one small map
    from operator to parent, in which every operator's way up is followed."""
    tree = operators.dropDuplicates(["server_name", "plan_handle", "node_id"]).groupBy("server_name", "plan_handle").agg(
        F.map_from_entries(F.collect_list(F.struct("node_id", F.coalesce("parent_node_id", F.lit(-1))))).alias("_up"))
    nodes = tree.select("server_name", "plan_handle", "_up", F.explode(F.map_keys("_up")).alias("node_id"))
    steps = F.sequence(F.lit(1), F.size("_up"))
    parent = lambda path: F.coalesce(F.try_element_at("_up", F.element_at(path, -1)), F.lit(-1))
    path = F.aggregate(steps, F.array("node_id"), lambda path, _: F.when(parent(path) < 0, path).otherwise(
        F.concat(path, F.array(parent(path)))))
    return nodes.select("server_name", "plan_handle", "node_id", F.explode(path).alias("ancestor_id"))


def operator_progress(samples: DataFrame, plans: DataFrame) -> DataFrame:
    """How far running queries had come when sampled: per plan operator, the rows produced so far against
    the rows estimated, in percent.

    The counters of a parallel operator's threads are added up, each zero estimate counting as 1 so that
    an operator always has a percentage. ``subtree_percent_complete`` adds up the operator and all below it,
    by the tree of the cached plan (NULL if the plan is not cached). More rows than estimated give more
    than 100."""
    estimate = F.when(F.col("estimate_row_count") == 0, 1).otherwise(F.col("estimate_row_count"))
    nodes = elements(samples, "query_profiles", SESSION).groupBy(*SESSION, "node_id").agg(
        F.min("physical_operator_name").alias("physical_operator_name"), F.count_distinct("thread_id").alias("threads"),
        F.sum("row_count").alias("row_count"), F.sum(estimate).alias("estimate_row_count"))
    nodes = nodes.join(_sessions(samples, "plan_handle"), SESSION)
    wanted = samples.where(F.size("query_profiles") > 0).select("server_name", "plan_handle").distinct()
    cached = plans.where(F.col("query_plan").isNotNull()).join(wanted, ["server_name", "plan_handle"], "left_semi")
    newest = cached.groupBy("server_name", "plan_handle").agg(F.max_by("query_plan", "collected_at").alias("query_plan"))
    above = _ancestors(plan_operator_rows(newest))
    below = nodes.join(above, ["server_name", "plan_handle", "node_id"]).groupBy(*SESSION, F.col("ancestor_id").alias("node_id")).agg(
        F.sum("row_count").alias("_rows"), F.sum("estimate_row_count").alias("_estimate"))
    return nodes.join(below, [*SESSION, "node_id"], "left").select(
        *SESSION, "node_id", "physical_operator_name", "threads", "row_count", "estimate_row_count",
        (F.col("row_count") * 100.0 / F.col("estimate_row_count")).alias("percent_complete"),
        (F.col("_rows") * 100.0 / F.col("_estimate")).alias("subtree_percent_complete"), "statement")


def waiting_tasks(samples: DataFrame) -> DataFrame:
    """Tasks of user sessions that were waiting when sampled: what for, how long, behind whom, and the
    statement. Waits for other threads of a parallel query name the plan operator (``node_id``)."""
    who = _sessions(samples.where("is_user_process"), "login_name", "host_name", "database_id", "plan_handle")
    node = F.regexp_extract("resource_description", r"nodeId=([0-9]+)", 1)
    return elements(samples, "task_waits", SESSION).join(who, SESSION).select(
        *SESSION, "exec_context_id", "wait_type", "wait_duration_ms", "blocking_session_id", "resource_description",
        F.when(node != "", node.cast("int")).alias("node_id"), "login_name", "host_name", "database_id", "statement", "plan_handle")


def user_waits(samples: DataFrame, ignore=IGNORABLE_WAITS) -> DataFrame:
    """Waits of user sessions when sampled, longest first, without idle and background waits."""
    waits = waiting_tasks(samples).where(~F.col("wait_type").isin(list(ignore)))
    return waits.select(*SESSION, "login_name", "host_name", "wait_type", "wait_duration_ms", "blocking_session_id",
                        "resource_description", "statement").orderBy(F.col("wait_duration_ms").desc(), *SESSION)


def allocation_page_type(page: str) -> Column:
    """Which allocation page of a data file ``page`` is. The first PFS, GAM and SGAM are pages 1 to 3; a PFS
    follows on every 8,088th page, and a GAM and right behind it an SGAM on every 511,232nd."""
    p = F.col(page)
    return (F.when((p == 1) | ((p > 0) & (p % 8088 == 0)), "PFS").when((p == 2) | ((p > 0) & (p % 511232 == 0)), "GAM")
            .when((p == 3) | ((p > 1) & (p % 511232 == 1)), "SGAM").otherwise("Not PFS, GAM or SGAM"))


def allocation_contention(samples: DataFrame) -> DataFrame:
    """Tasks that waited for a page of tempdb (database 2), with the kind of allocation page it is."""
    page = F.split("resource_description", ":")
    waits = waiting_tasks(samples).where(F.col("wait_type").startswith("PAGELATCH")
                                         & F.col("resource_description").rlike("^2:[0-9]+:[0-9]+$"))
    return waits.select(*SESSION, "exec_context_id", "wait_type", "wait_duration_ms", "blocking_session_id",
                        "resource_description", page[1].cast("int").alias("file_id"), page[2].cast("long").alias("page_id"),
                        "statement").withColumn("page_type", allocation_page_type("page_id"))


def blocked_locks(samples: DataFrame, objects: DataFrame, databases: DataFrame) -> DataFrame:
    """Lock requests that were waiting when sampled, with the mode asked for, the database object, and the
    session in the way: the one that the waiting task names, else one that holds a lock on the same thing."""
    thing = [*SAMPLE, "resource_type", "database_id", "object_id", "resource_description"]
    locks = elements(samples, "lock_requests", SESSION)
    same = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in thing[3:]]
    on = [*thing[:3], *[f"_{c}" for c in thing[3:]]]
    held = locks.where(F.col("request_status") == "GRANT").select(*thing[:3], *same, "session_id", "request_mode").groupBy(*on).agg(
        F.min(F.struct("session_id", "request_mode")).alias("_low"), F.max(F.struct("session_id", "request_mode")).alias("_high"))
    named = elements(samples, "task_waits", SESSION).where(F.col("wait_type").startswith("LCK")).groupBy(*SESSION).agg(
        F.min("blocking_session_id").alias("_named"))
    asked = locks.where(F.col("request_status") == "WAIT").select("*", *same)
    other = F.when(F.col("_low.session_id") != F.col("session_id"), F.col("_low")).when(
        F.col("_high.session_id") != F.col("session_id"), F.col("_high"))
    object_names = objects.groupBy("server_name", "database_id", "object_id").agg(
        F.max("schema_name").alias("schema_name"), F.max("object_name").alias("object_name"))
    names = databases.groupBy("server_name", "database_id").agg(F.max("name").alias("database_name"))
    return (asked.join(held, on, "left").join(named, SESSION, "left")
            .join(object_names, ["server_name", "database_id", "object_id"], "left").join(names, ["server_name", "database_id"], "left")
            .select(*SESSION, "resource_type", "request_mode", F.coalesce("_named", other["session_id"]).alias("blocking_session_id"),
                    other["request_mode"].alias("held_mode"), "database_id", "database_name", "schema_name", "object_name",
                    "resource_description"))


def connection_counts(samples: DataFrame, databases: DataFrame) -> DataFrame:
    """Connections per server, database and login in each server's newest sample."""
    last = samples.groupBy("server_name").agg(F.max("collected_at").alias("collected_at"))
    now = samples.join(last, SAMPLE, "left_semi").where(F.col("database_id") > 0)
    names = databases.groupBy("server_name", "database_id").agg(F.max("name").alias("database_name"))
    counts = now.groupBy(*SAMPLE, "database_id", "login_name").agg(F.count_distinct("session_id").alias("connections"))
    return counts.join(names, ["server_name", "database_id"], "left").select(
        *SAMPLE, "database_id", "database_name", "login_name", "connections")


def run_running_requests(spark: SparkSession, tables: str) -> DataFrame:
    return running_requests(read_table(spark, tables, "session_samples"), read_table(spark, tables, "plan_cache"))


def run_open_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return open_transactions(read_table(spark, tables, "session_samples"), read_table(spark, tables, "db_catalog"))


def run_operator_progress(spark: SparkSession, tables: str) -> DataFrame:
    return operator_progress(read_table(spark, tables, "session_samples"), read_table(spark, tables, "plan_cache"))


def run_waiting_tasks(spark: SparkSession, tables: str) -> DataFrame:
    return waiting_tasks(read_table(spark, tables, "session_samples"))


def run_user_waits(spark: SparkSession, tables: str) -> DataFrame:
    return user_waits(read_table(spark, tables, "session_samples"))


def run_allocation_contention(spark: SparkSession, tables: str) -> DataFrame:
    return allocation_contention(read_table(spark, tables, "session_samples"))


def run_blocked_locks(spark: SparkSession, tables: str) -> DataFrame:
    return blocked_locks(read_table(spark, tables, "session_samples"), read_table(spark, tables, "object_catalog"),
                         read_table(spark, tables, "db_catalog"))


def run_connection_counts(spark: SparkSession, tables: str) -> DataFrame:
    return connection_counts(read_table(spark, tables, "session_samples"), read_table(spark, tables, "db_catalog"))
