"""Workload reports over plan-cache statement statistics and cached plans: top statements by a
resource, resource shares, duplicate and unstable plans, cache pollution, fingerprint rollups,
single-use plans, procedure statements, plan search, CPU per database and counter deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.functions.numeric import int_div, rounded_ratio
from fleetwatch.functions.text import statement_text
from fleetwatch.functions.time import boundaries_crossed
from fleetwatch.operators.ranking import top_k
from fleetwatch.operators.snapshots import latest_snapshot, per_item_delta
from fleetwatch.sources.tables import read_table

STAT_KEY = ["server_name", "collected_at", "plan_handle", "statement_start_offset", "statement_end_offset"]
ENTRY_KEY = ["server_name", "plan_handle", "statement_start_offset", "statement_end_offset"]
MB = 1048576


def latest_stats(stats: DataFrame) -> DataFrame:
    """Each server's latest statement-statistics snapshot, one row per cached statement."""
    return latest_snapshot(stats).dropDuplicates(STAT_KEY)


def latest_plans(plans: DataFrame) -> DataFrame:
    """Each server's latest plan-cache snapshot, one row per plan handle."""
    return latest_snapshot(plans).dropDuplicates(["server_name", "collected_at", "plan_handle"])


def _only(df: DataFrame, wanted: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose (server, plan handle) is in ``wanted``: a semi join that filters the
    history before it is shuffled, when only a few handles are needed."""
    if wanted is None:
        return df
    return df.join(wanted.select("server_name", "plan_handle").distinct(), ["server_name", "plan_handle"], "left_semi")


def newest_plan_xml(plans: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The plan XML of each (server, plan handle) (of those in ``wanted``) from its newest
    plan-cache row (a partial aggregate, so a server with many rows is combined map-side)."""
    return _only(plans, wanted).groupBy("server_name", "plan_handle").agg(
        F.max_by("query_plan", "collected_at").alias("query_plan"))


def batch_texts(stats: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The batch text of each (server, plan handle) (of those in ``wanted``); every row of a handle
    carries the same text."""
    return _only(stats, wanted).groupBy("server_name", "plan_handle").agg(F.max("batch_text").alias("batch_text"))


def database_names(databases: DataFrame) -> DataFrame:
    return databases.dropDuplicates(["server_name", "database_id"]).select(
        "server_name", "database_id", F.col("name").alias("database_name"))


_METRIC_COLUMN = {
    "cpu": "total_worker_time",
    "logical_reads": "total_logical_reads",
    "physical_reads": "total_physical_reads",
    "logical_writes": "total_logical_writes",
}


def top_queries(stats: DataFrame, plans: DataFrame, databases: DataFrame, metric: str = "cpu",
                k: int = 20) -> DataFrame:
    """Per server, the ``k`` cached statements with the largest total of ``metric`` in the latest
    snapshot, with integer per-call averages, call rate, cache age, text and plan.

    Text, database names and plans are joined after the top-k cut, so only k rows per server
    travel to those joins.
    """
    total = _METRIC_COLUMN[metric]
    s = latest_stats(stats)
    top = top_k(s, ["server_name"], [F.col(total).desc(), F.col("plan_handle"), F.col("statement_start_offset"),
                                     F.col("statement_end_offset")], k, rank_col="query_rank")
    now = F.col("collected_at")
    secs = boundaries_crossed("SECOND", "creation_time", now)
    top = (top.join(database_names(databases), ["server_name", "database_id"], "left")
           .join(newest_plan_xml(plans, top), ["server_name", "plan_handle"], "left"))
    cols = [
        "server_name", F.col("query_rank").cast("int"), "plan_handle", "statement_start_offset",
        "statement_end_offset", "batch_text", "database_name", total, "execution_count",
        int_div("total_worker_time", "execution_count").alias("avg_worker_time"),
        int_div("total_elapsed_time", "execution_count").alias("avg_elapsed_time"),
        int_div("execution_count", secs).alias("calls_per_second"), "max_logical_reads", "max_logical_writes",
        boundaries_crossed("MINUTE", "creation_time", now).alias("age_minutes"), "query_plan_hash", "query_plan",
    ]
    if metric == "logical_reads":
        cols.append(int_div(total, "execution_count").alias("avg_logical_reads"))
    elif metric == "physical_reads":
        cols.append(int_div(total, "execution_count").alias("avg_physical_reads"))
    elif metric == "logical_writes":
        cols.append(int_div(total, "execution_count").alias("avg_logical_writes"))
        cols.append(int_div(total, boundaries_crossed("MINUTE", "creation_time", now), None)
                    .alias("logical_writes_per_minute"))
    return top.select(*cols)


SHARE_TOTALS = ["total_worker_time", "total_physical_reads", "total_logical_writes", "total_logical_reads",
                "total_clr_time", "total_elapsed_time"]


def query_resource_share(stats: DataFrame, k: int = 20) -> DataFrame:
    """Per server, the ``k`` statements with most CPU and each one's percentage of the server's total
    CPU, reads, writes, CLR and elapsed time (a zero total counts as 1)."""
    s = latest_stats(stats)
    totals = s.groupBy("server_name").agg(*[F.sum(c).alias(f"_all_{c}") for c in SHARE_TOTALS])
    top = top_k(s, ["server_name"], [F.col("total_worker_time").desc(), F.col("plan_handle"),
                                     F.col("statement_start_offset"), F.col("statement_end_offset")],
                k, rank_col="query_rank").join(totals, "server_name")
    pct = []
    for c in SHARE_TOTALS:
        den = F.when(F.col(f"_all_{c}") == 0, F.lit(1)).otherwise(F.col(f"_all_{c}"))
        pct += [F.col(c), rounded_ratio(F.col(c) * 100, den, 4, 7).alias(f"pct_{c}")]
    return top.select("server_name", F.col("query_rank").cast("int"), "database_id", "object_id", "plan_handle",
                      "statement_start_offset", "statement_end_offset",
                      statement_text("batch_text", "statement_start_offset", "statement_end_offset").alias("statement_text"),
                      *pct, F.col("plan_generation_num").alias("total_recompiles"), "execution_count")


def duplicate_plans(stats: DataFrame, plans: DataFrame) -> DataFrame:
    """Statements whose query hash is cached under more than one entry in the latest snapshot, with
    the number of entries and of distinct plans."""
    s = latest_stats(stats)
    per_hash = s.groupBy("server_name", "query_hash").agg(
        F.count("*").alias("plan_count"), F.count_distinct("query_plan_hash").alias("distinct_plan_count"))
    dup = s.join(per_hash.where(F.col("plan_count") > 1), ["server_name", "query_hash"], "inner")
    dup = dup.join(newest_plan_xml(plans, dup), ["server_name", "plan_handle"], "left")
    return dup.select("server_name", "query_hash", "plan_handle", "statement_start_offset", "plan_count",
                      "distinct_plan_count", "batch_text", "query_plan")


def cache_pollution(plans: DataFrame) -> DataFrame:
    """Per server and cache object type: plans, megabytes, average use, single-use plans and the
    share of memory they waste."""
    p = latest_plans(plans)
    single = F.col("usecounts") == 1
    agg = p.groupBy("server_name", "objtype").agg(
        F.count("*").alias("total_plans"), F.sum("size_in_bytes").alias("_bytes"),
        F.sum("usecounts").alias("_uses"), F.count_if(single).alias("single_use_plans"),
        F.coalesce(F.sum(F.when(single, F.col("size_in_bytes"))), F.lit(0)).alias("_single_bytes"))
    return agg.select("server_name", "objtype", "total_plans",
                      rounded_ratio("_bytes", F.lit(MB), 6, 24).alias("total_mb"),
                      int_div("_uses", "total_plans").alias("avg_use_count"), "single_use_plans",
                      rounded_ratio("_single_bytes", F.lit(MB), 6, 24).alias("single_use_mb"),
                      rounded_ratio(F.col("_single_bytes") * 100, "_bytes", 6, 24).alias("percent_wasted"))


def _stats_with_plans(stats: DataFrame, plans: DataFrame) -> DataFrame:
    p = latest_plans(plans).select("server_name", "plan_handle", "objtype", "size_in_bytes")
    return latest_stats(stats).join(p, ["server_name", "plan_handle"], "inner")


def plan_instability(stats: DataFrame, plans: DataFrame) -> DataFrame:
    """Per server and query hash: distinct plans, total executions and plan memory."""
    j = _stats_with_plans(stats, plans)
    agg = j.groupBy("server_name", "query_hash").agg(
        F.count_distinct("query_plan_hash").alias("distinct_plans"),
        F.sum("execution_count").alias("execution_total"), F.sum("size_in_bytes").alias("_bytes"))
    return agg.select("server_name", "query_hash", "distinct_plans", "execution_total",
                      rounded_ratio("_bytes", F.lit(MB), 6, 24).alias("total_mb"))


ROLLUP_TOTALS = ["total_worker_time", "total_logical_reads", "total_physical_reads", "total_logical_writes",
                 "total_elapsed_time"]


def fingerprint_rollup(stats: DataFrame, plans: DataFrame, pattern: str = "%") -> DataFrame:
    """Per server, object type, query hash and plan hash: workload totals, per-execution averages
    and the smallest statement text as an example. ``pattern`` filters batch texts (LIKE,
    ignoring case)."""
    j = _stats_with_plans(stats, plans).where(F.col("batch_text").ilike(pattern))
    j = j.withColumn("_stmt", statement_text("batch_text", "statement_start_offset", "statement_end_offset"))
    agg = j.groupBy("server_name", "objtype", "query_hash", "query_plan_hash").agg(
        F.sum("size_in_bytes").alias("_bytes"), F.sum("execution_count").alias("execution_total"),
        *[F.sum(c).alias(c) for c in ROLLUP_TOTALS],
        F.min("_stmt").alias("example_statement"), F.min("plan_handle").alias("example_plan_handle"))
    avgs = [int_div(c, "execution_total").alias(c.replace("total_", "avg_")) for c in ROLLUP_TOTALS]
    return agg.select("server_name", "objtype", "query_hash", "query_plan_hash",
                      rounded_ratio("_bytes", F.lit(MB), 6, 24).alias("total_mb"), "execution_total",
                      *ROLLUP_TOTALS, *avgs, "example_statement", "example_plan_handle")


def single_use_plans(plans: DataFrame, stats: DataFrame, k: int = 100) -> DataFrame:
    """Per server, the ``k`` largest ad hoc plans used only once, with their batch text."""
    p = latest_plans(plans).where((F.col("objtype") == "Adhoc") & (F.col("usecounts") == 1))
    top = top_k(p, ["server_name"], [F.col("size_in_bytes").desc(), F.col("plan_handle")], k)
    return (top.join(batch_texts(stats, top), ["server_name", "plan_handle"], "left")
            .select("server_name", "plan_handle", "size_in_bytes", "batch_text"))


def procedure_statements(stats: DataFrame, plans: DataFrame) -> DataFrame:
    """Statements of each cached stored procedure in offset order, with executions, recompile
    generation and text."""
    procs = latest_plans(plans).where(F.col("objtype") == "Proc").select("server_name", "plan_handle")
    s = latest_stats(stats).join(procs, ["server_name", "plan_handle"], "left_semi")
    w = Window.partitionBy("server_name", "plan_handle").orderBy("statement_start_offset", "statement_end_offset")
    return s.select("server_name", "database_id", "object_id", "plan_handle", "statement_start_offset",
                    "statement_end_offset", F.row_number().over(w).cast("int").alias("statement_order"),
                    statement_text("batch_text", "statement_start_offset", "statement_end_offset").alias("statement_text"),
                    "execution_count", "plan_generation_num", "creation_time")


def find_plans(plans: DataFrame, stats: DataFrame, pattern: str = "%Invoice%") -> DataFrame:
    """Cached plans whose batch text matches a LIKE ``pattern``, ignoring case."""
    texts = batch_texts(stats.where(F.col("batch_text").ilike(pattern)))
    p = latest_plans(plans).join(texts, ["server_name", "plan_handle"], "inner")
    return p.select("server_name", "plan_handle", "objtype", "usecounts", "size_in_bytes", "batch_text", "query_plan")


def cpu_by_database(stats: DataFrame, databases: DataFrame) -> DataFrame:
    """Per server, CPU milliseconds of cached statements by database (system and resource databases
    left out), ranked, with each database's percentage of the server total."""
    s = latest_stats(stats).where((F.col("database_id") > 4) & (F.col("database_id") != 32767))
    per_db = s.groupBy("server_name", "database_id").agg(
        int_div(F.sum("total_worker_time"), F.lit(1000)).alias("cpu_time_ms"))
    w = Window.partitionBy("server_name")
    ranked = per_db.select("*", F.sum("cpu_time_ms").over(w).alias("_total"),
                           F.row_number().over(w.orderBy(F.col("cpu_time_ms").desc(), "database_id"))
                           .cast("int").alias("cpu_rank"))
    return (ranked.join(database_names(databases), ["server_name", "database_id"], "left")
            .select("server_name", "database_id", "database_name", "cpu_time_ms", "cpu_rank",
                    rounded_ratio(F.col("cpu_time_ms") * 100, "_total", 2, 5).alias("cpu_percent")))


DELTA_COUNTERS = ["execution_count", "total_worker_time", "total_elapsed_time", "total_logical_reads",
                  "total_physical_reads", "total_logical_writes"]


def query_stat_deltas(stats: DataFrame) -> DataFrame:
    """Per cached statement, workload increments between its consecutive snapshots; a recreated
    entry (new creation time) or a fallen counter restarts from the current values."""
    d = per_item_delta(stats, DELTA_COUNTERS, ENTRY_KEY, reset_on_change=["creation_time"], carry=["query_hash"])
    names = ["executions", "worker_time", "elapsed_time", "logical_reads", "physical_reads", "logical_writes"]
    return d.select(*ENTRY_KEY, "query_hash", "interval_start", "interval_end",
                    *[F.col(f"{c}_delta").alias(n) for c, n in zip(DELTA_COUNTERS, names)], "was_reset")


def statement_regressions(stats: DataFrame, factor: float = 2.0, min_executions: int = 10) -> DataFrame:
    """Cached statements whose average elapsed time per execution in their newest sampling interval
    is at least ``factor`` times their average over all earlier intervals (each side with at least
    ``min_executions`` executions): candidates for a plan or data regression."""
    d = query_stat_deltas(stats).where(F.col("executions") > 0)
    keys = ["server_name", "plan_handle", "statement_start_offset", "statement_end_offset"]
    newest = d.groupBy(*keys).agg(F.max("interval_end").alias("_last"))
    d = d.join(newest, keys)
    is_last = F.col("interval_end") == F.col("_last")
    agg = d.groupBy(*keys).agg(
        F.max_by("query_hash", "interval_end").alias("query_hash"), F.max("_last").alias("interval_end"),
        F.sum(F.when(is_last, F.col("executions"))).alias("recent_executions"),
        F.sum(F.when(is_last, F.col("elapsed_time"))).alias("_recent_elapsed"),
        F.sum(F.when(~is_last, F.col("executions"))).alias("earlier_executions"),
        F.sum(F.when(~is_last, F.col("elapsed_time"))).alias("_earlier_elapsed"))
    recent = F.col("_recent_elapsed") / F.col("recent_executions")
    earlier = F.col("_earlier_elapsed") / F.col("earlier_executions")
    out = agg.where((F.col("recent_executions") >= min_executions) & (F.col("earlier_executions") >= min_executions))
    out = out.select(*keys, "query_hash", "interval_end", "recent_executions", "earlier_executions",
                     recent.alias("recent_avg_elapsed_us"), earlier.alias("earlier_avg_elapsed_us"),
                     (recent / earlier).alias("ratio"))
    return out.where((F.col("earlier_avg_elapsed_us") > 0) & (F.col("ratio") >= factor))


def run_statement_regressions(spark: SparkSession, tables: str) -> DataFrame:
    return statement_regressions(read_table(spark, tables, "query_stat_snapshots"))


def _read(spark, tables, *names):
    return [read_table(spark, tables, n) for n in names]


def run_top_queries_by_cpu(spark: SparkSession, tables: str) -> DataFrame:
    return top_queries(*_read(spark, tables, "query_stat_snapshots", "plan_cache", "db_catalog"), metric="cpu")


def run_top_queries_by_logical_reads(spark: SparkSession, tables: str) -> DataFrame:
    return top_queries(*_read(spark, tables, "query_stat_snapshots", "plan_cache", "db_catalog"),
                       metric="logical_reads")


def run_top_queries_by_physical_reads(spark: SparkSession, tables: str) -> DataFrame:
    return top_queries(*_read(spark, tables, "query_stat_snapshots", "plan_cache", "db_catalog"),
                       metric="physical_reads")


def run_top_queries_by_logical_writes(spark: SparkSession, tables: str) -> DataFrame:
    return top_queries(*_read(spark, tables, "query_stat_snapshots", "plan_cache", "db_catalog"),
                       metric="logical_writes")


def run_query_resource_share(spark: SparkSession, tables: str) -> DataFrame:
    return query_resource_share(read_table(spark, tables, "query_stat_snapshots"))


def run_duplicate_plans(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_plans(*_read(spark, tables, "query_stat_snapshots", "plan_cache"))


def run_cache_pollution(spark: SparkSession, tables: str) -> DataFrame:
    return cache_pollution(read_table(spark, tables, "plan_cache"))


def run_plan_instability(spark: SparkSession, tables: str) -> DataFrame:
    return plan_instability(*_read(spark, tables, "query_stat_snapshots", "plan_cache"))


def run_fingerprint_rollup(spark: SparkSession, tables: str) -> DataFrame:
    return fingerprint_rollup(*_read(spark, tables, "query_stat_snapshots", "plan_cache"))


def run_single_use_plans(spark: SparkSession, tables: str) -> DataFrame:
    return single_use_plans(*_read(spark, tables, "plan_cache", "query_stat_snapshots"))


def run_procedure_statements(spark: SparkSession, tables: str) -> DataFrame:
    return procedure_statements(*_read(spark, tables, "query_stat_snapshots", "plan_cache"))


def run_find_plans(spark: SparkSession, tables: str) -> DataFrame:
    return find_plans(*_read(spark, tables, "plan_cache", "query_stat_snapshots"))


def run_cpu_by_database(spark: SparkSession, tables: str) -> DataFrame:
    return cpu_by_database(*_read(spark, tables, "query_stat_snapshots", "db_catalog"))


def run_query_stat_deltas(spark: SparkSession, tables: str) -> DataFrame:
    return query_stat_deltas(read_table(spark, tables, "query_stat_snapshots"))


def procedure_runtime(runtime: DataFrame, objects: DataFrame) -> DataFrame:
    """Per stored procedure, plan and hour, the executions that the query store measured and their average
    duration, CPU time and reads, weighted by executions: a change of plan shows as a change of runtime."""
    keys = ["server_name", "database_id", "object_id", "plan_id", "interval_start", "interval_end"]
    rows = runtime.where(F.col("object_id").isNotNull()).dropDuplicates([*keys, "query_id", "execution_type"])
    count = F.sum("count_executions")
    average = lambda c: (F.sum(F.col(c) * F.col("count_executions")) / F.when(count > 0, count))
    per = rows.groupBy(*keys).agg(
        F.count_distinct("query_id").alias("statements"), count.alias("executions"),
        F.sum(F.when(F.col("execution_type") != 0, F.col("count_executions")).otherwise(0)).alias("unfinished_executions"),
        average("avg_duration").alias("avg_duration_us"), average("avg_cpu_time").alias("avg_cpu_us"),
        average("avg_logical_io_reads").alias("avg_logical_reads"))
    names = objects.groupBy(*keys[:3]).agg(F.max("schema_name").alias("schema_name"), F.max("object_name").alias("procedure_name"))
    return per.join(names, keys[:3], "left").select(*keys[:3], "schema_name", "procedure_name", *keys[3:], *per.columns[6:])


def query_waits(runtime: DataFrame, k: int | None = None) -> DataFrame:
    """Per query, plan and wait category: the time spent waiting that the query store measured, with the
    plan's total over all categories and its rank by that total on the server (``k``: only the first
    ranks). Plans that never waited have no row."""
    plan = ["server_name", "database_id", "query_id", "plan_id"]
    waits = runtime.select(*plan, F.explode("query_store_waits").alias("_w")).groupBy(
        *plan, F.col("_w.wait_category").alias("wait_category")).agg(
        F.sum("_w.total_query_wait_time_ms").alias("category_wait_time_ms"))
    ranked = waits.withColumn("total_query_wait_time_ms", F.sum("category_wait_time_ms").over(Window.partitionBy(*plan)))
    ranked = ranked.withColumn("wait_rank", F.dense_rank().over(
        Window.partitionBy("server_name").orderBy(F.col("total_query_wait_time_ms").desc(), *plan[1:])))
    if k is not None:
        ranked = ranked.where(F.col("wait_rank") <= k)
    return ranked.select(*plan, "wait_rank", "total_query_wait_time_ms", "wait_category", "category_wait_time_ms")


def run_procedure_runtime(spark: SparkSession, tables: str) -> DataFrame:
    return procedure_runtime(*_read(spark, tables, "query_store_runtime", "object_catalog"))


def run_query_waits(spark: SparkSession, tables: str) -> DataFrame:
    return query_waits(read_table(spark, tables, "query_store_runtime"))
