"""Wait-statistics reports: Pareto of waits since restart and per interval, counter deltas,
top waits, the latest sample interval, counter reset time and an HTML rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.functions.numeric import rounded_ratio
from fleetwatch.functions.time import boundaries_crossed, hms_label
from fleetwatch.functions.wait_lists import (
    BENIGN_WAITS_INTERVAL,
    BENIGN_WAITS_SINCE_RESTART,
    CLOCK_LIKE_WAIT,
    IGNORABLE_WAITS,
    wait_category,
)
from fleetwatch.operators.ranking import pareto, top_k
from fleetwatch.operators.snapshots import latest_snapshot, snapshot_delta
from fleetwatch.reports import DEFAULT_AS_OF
from fleetwatch.sources.html import html_tables
from fleetwatch.sources.tables import read_table

WAIT_KEY = ["server_name", "collected_at", "wait_type"]
COUNTERS = ["waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms"]


def _pareto_columns(df: DataFrame, by: list[str], threshold: int, extra: list[str]) -> DataFrame:
    """Rank waits by time within ``by``, cut at ``threshold`` percent and format the columns."""
    ranked = pareto(df, by, "wait_time_ms", [F.col("wait_time_ms").desc(), F.col("wait_type")],
                    threshold, rank_col="wait_rank")
    res = F.col("wait_time_ms") - F.col("signal_wait_time_ms")
    per_wait = F.col("waiting_tasks_count") * 1000
    return ranked.select(
        "server_name", *extra, "wait_type", F.col("wait_rank").cast("int"),
        rounded_ratio("wait_time_ms", F.lit(1000), 2, 16).alias("wait_s"),
        rounded_ratio(res, F.lit(1000), 2, 16).alias("resource_s"),
        rounded_ratio("signal_wait_time_ms", F.lit(1000), 2, 16).alias("signal_s"),
        F.col("waiting_tasks_count").alias("wait_count"),
        rounded_ratio(F.col("wait_time_ms") * 100, "_total", 2, 5).alias("percentage"),
        rounded_ratio("wait_time_ms", per_wait, 4, 16).alias("avg_wait_s"),
        rounded_ratio(res, per_wait, 4, 16).alias("avg_res_s"),
        rounded_ratio("signal_wait_time_ms", per_wait, 4, 16).alias("avg_sig_s"))


def wait_pareto(waits: DataFrame, as_of=DEFAULT_AS_OF, ignore=BENIGN_WAITS_SINCE_RESTART,
                threshold: int = 95) -> DataFrame:
    """Per server, the wait types making up the first ``threshold`` percent of wait time since the
    last restart (the latest snapshot at or before ``as_of``), without benign and unused waits."""
    snap = latest_snapshot(waits, as_of=as_of).dropDuplicates(WAIT_KEY)
    kept = snap.where((F.col("waiting_tasks_count") > 0) & ~F.col("wait_type").isin(list(ignore)))
    return _pareto_columns(kept, ["server_name"], threshold, [])


def wait_deltas(waits: DataFrame) -> DataFrame:
    """Per-interval increments of the cumulative wait counters between consecutive snapshots of
    a server. Types new in a snapshot count in full (``is_new``); when any counter fell the
    counters restarted (``was_reset``) and the later values are used."""
    d = snapshot_delta(waits, COUNTERS, ["wait_type"])
    return d.select("server_name", "interval_start", "interval_end", "wait_type",
                    F.col("waiting_tasks_count_delta").alias("waiting_tasks_delta"),
                    "wait_time_ms_delta", "signal_wait_time_ms_delta", "is_new", "was_reset")


def interval_wait_pareto(waits: DataFrame, ignore=BENIGN_WAITS_INTERVAL, threshold: int = 95) -> DataFrame:
    """Per server and sampling interval, the wait types covering ``threshold`` percent of the wait
    time accrued between two consecutive snapshots."""
    d = snapshot_delta(waits, COUNTERS, ["wait_type"])
    kept = d.where((F.col("wait_time_ms_delta") > 0)
                   & (F.col("is_new") | (F.col("waiting_tasks_count_delta") > 0))
                   & ~F.col("wait_type").isin(list(ignore)))
    kept = kept.select("server_name", "interval_start", "interval_end", "wait_type",
                       *[F.col(f"{c}_delta").alias(c) for c in COUNTERS])
    return _pareto_columns(kept, ["server_name", "interval_end"], threshold, ["interval_start", "interval_end"])


def top_waits(waits: DataFrame, as_of=DEFAULT_AS_OF, ignore=IGNORABLE_WAITS, k: int = 25) -> DataFrame:
    """Per server, the ``k`` wait types with the most wait time since startup, with their share of
    the server total and average milliseconds per wait."""
    snap = latest_snapshot(waits, as_of=as_of).dropDuplicates(WAIT_KEY)
    kept = snap.where(~F.col("wait_type").isin(list(ignore)))
    kept = kept.withColumn("_total", F.sum("wait_time_ms").over(Window.partitionBy("server_name")))
    top = top_k(kept, ["server_name"], [F.col("wait_time_ms").desc(), F.col("wait_type")], k)
    return top.select(
        "server_name", "wait_type", F.col("wait_time_ms").alias("sum_wait_time_ms"),
        rounded_ratio(F.col("wait_time_ms") * 100, "_total", 1, 12).alias("pct_wait_time"),
        F.col("waiting_tasks_count").alias("sum_waiting_tasks"),
        F.coalesce(rounded_ratio("wait_time_ms", "waiting_tasks_count", 1, 12),
                   F.lit(0).cast("decimal(12,1)")).alias("avg_wait_time_ms"))


def latest_wait_sample(waits: DataFrame, ignore=IGNORABLE_WAITS) -> DataFrame:
    """Per server, what was waited on between its two most recent snapshots."""
    uniq = waits.dropDuplicates(WAIT_KEY)
    times = uniq.select("server_name", "collected_at").distinct()
    last2 = top_k(times, ["server_name"], [F.col("collected_at").desc()], 2, rank_col="_rn")
    pair = (last2.groupBy("server_name")
            .agg(F.max("collected_at").alias("_t2"), F.min("collected_at").alias("_t1"),
                 F.count("*").alias("_n"))
            .where(F.col("_n") == 2))
    kept = uniq.where(~F.col("wait_type").isin(list(ignore)))
    second = kept.join(pair.select("server_name", F.col("_t2").alias("collected_at"), "_t1"),
                       ["server_name", "collected_at"], "inner")
    first = kept.select("server_name", F.col("collected_at").alias("_t1"), "wait_type",
                        F.col("waiting_tasks_count").alias("_c1"), F.col("wait_time_ms").alias("_w1"))
    j = second.join(first, ["server_name", "_t1", "wait_type"], "inner")
    dc = F.col("waiting_tasks_count") - F.col("_c1")
    dw = F.col("wait_time_ms") - F.col("_w1")
    return (j.where(dc > 0)
            .select("server_name", F.col("collected_at").alias("second_sample_time"),
                    boundaries_crossed("SECOND", "_t1", "collected_at").alias("sample_seconds"),
                    "wait_type", rounded_ratio(dw, F.lit(1000), 1, 12).alias("wait_time_s"),
                    dc.alias("number_of_waits"), rounded_ratio(dw, dc, 1, 12).alias("avg_ms_per_wait")))


def counter_reset_time(waits: DataFrame, servers: DataFrame) -> DataFrame:
    """Per server, when wait statistics were last cleared (latest sample time minus the total of a
    clock-like idle wait), beside the server's start time and uptime."""
    snap = latest_snapshot(waits).dropDuplicates(WAIT_KEY)
    times = snap.select("server_name", "collected_at").distinct()
    clock = snap.where(F.col("wait_type") == CLOCK_LIKE_WAIT).select(
        "server_name", F.floor(F.col("wait_time_ms") / 1000).cast("long").alias("_clock_s"))
    srv = servers.dropDuplicates(["server_name"]).select("server_name", "start_time")
    up = F.timestamp_diff("SECOND", F.col("start_time"), F.col("collected_at"))
    return (times.join(clock, "server_name", "left").join(srv, "server_name", "left")
            .select("server_name", "collected_at",
                    F.when(F.col("_clock_s").isNotNull(),
                           F.timestamp_add("SECOND", -F.col("_clock_s"), F.col("collected_at"))).alias("cleared_at"),
                    "start_time",
                    F.when(F.col("start_time").isNotNull(), hms_label(up, "days")).alias("uptime_label")))


def html_wait_report(waits: DataFrame, servers: DataFrame, as_of=DEFAULT_AS_OF, k: int = 25) -> DataFrame:
    """The ranked top waits of each server rendered as one escaped HTML table per server."""
    top = top_waits(waits, as_of, k=k)
    top = top.withColumn("rank", F.row_number().over(
        Window.partitionBy("server_name").orderBy(F.col("sum_wait_time_ms").desc(), "wait_type")))
    srv = servers.dropDuplicates(["server_name"]).select(
        "server_name", F.lower(F.trim("environment")).alias("environment"))
    cols = ["rank", "wait_type", "sum_wait_time_ms", "pct_wait_time", "sum_waiting_tasks", "avg_wait_time_ms"]
    return html_tables(top.join(srv, "server_name", "left"), ["server_name", "environment"], cols, "rank")


def server_restarts(waits: DataFrame, servers: DataFrame) -> DataFrame:
    """Restarts seen in the wait counters: sampling intervals of a server in which the counters fell
    (for the clock-like idle wait, or for most wait types), with how many types restarted and the
    server's reported start time when it falls inside the interval."""
    d = wait_deltas(waits)
    per = d.groupBy("server_name", "interval_start", "interval_end").agg(
        F.count("*").alias("wait_types"), F.count_if("was_reset").alias("reset_types"),
        F.max(F.when(F.col("wait_type") == CLOCK_LIKE_WAIT, F.col("was_reset"))).alias("clock_reset"))
    restarts = per.where(F.coalesce("clock_reset", F.lit(False)) | (F.col("reset_types") * 2 > F.col("wait_types")))
    srv = servers.dropDuplicates(["server_name"]).select("server_name", "start_time")
    inside = (F.col("start_time") > F.col("interval_start")) & (F.col("start_time") <= F.col("interval_end"))
    return restarts.join(srv, "server_name", "left").select(
        "server_name", "interval_start", "interval_end", "reset_types", "wait_types",
        F.coalesce("clock_reset", F.lit(False)).alias("clock_reset"),
        F.when(inside, F.col("start_time")).alias("reported_start_time"))


def run_server_restarts(spark: SparkSession, tables: str) -> DataFrame:
    return server_restarts(read_table(spark, tables, "wait_snapshots"), read_table(spark, tables, "fleet_servers"))


def wait_category_trends(waits: DataFrame, ignore=BENIGN_WAITS_SINCE_RESTART) -> DataFrame:
    """Per server, day (of the interval end) and wait category: wait time, signal time and waits
    accrued, from the counter differences of consecutive snapshots, benign waits left out."""
    d = wait_deltas(waits).where(~F.col("wait_type").isin(list(ignore)))
    return d.groupBy("server_name", F.to_date("interval_end").alias("day"),
                     wait_category("wait_type").alias("wait_category")).agg(
        F.sum("wait_time_ms_delta").alias("wait_time_ms"), F.sum("signal_wait_time_ms_delta").alias("signal_wait_time_ms"),
        F.sum("waiting_tasks_delta").alias("waits"))


def run_wait_category_trends(spark: SparkSession, tables: str) -> DataFrame:
    return wait_category_trends(read_table(spark, tables, "wait_snapshots"))


def run_wait_pareto(spark: SparkSession, tables: str) -> DataFrame:
    return wait_pareto(read_table(spark, tables, "wait_snapshots"))


def run_wait_deltas(spark: SparkSession, tables: str) -> DataFrame:
    return wait_deltas(read_table(spark, tables, "wait_snapshots"))


def run_interval_wait_pareto(spark: SparkSession, tables: str) -> DataFrame:
    return interval_wait_pareto(read_table(spark, tables, "wait_snapshots"))


def run_top_waits(spark: SparkSession, tables: str) -> DataFrame:
    return top_waits(read_table(spark, tables, "wait_snapshots"))


def run_latest_wait_sample(spark: SparkSession, tables: str) -> DataFrame:
    return latest_wait_sample(read_table(spark, tables, "wait_snapshots"))


def run_counter_reset_time(spark: SparkSession, tables: str) -> DataFrame:
    return counter_reset_time(read_table(spark, tables, "wait_snapshots"), read_table(spark, tables, "fleet_servers"))


def run_html_wait_report(spark: SparkSession, tables: str) -> DataFrame:
    return html_wait_report(read_table(spark, tables, "wait_snapshots"), read_table(spark, tables, "fleet_servers"))
