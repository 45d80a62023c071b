"""CPU alerting: threshold windows enriched with the statements that ran in them, missing-index
advice and an HTML report; and per-server pressure gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.operators.nested import elements
from fleetwatch.operators.ranking import top_k
from fleetwatch.plans.reports import missing_index_advice
from fleetwatch.reports.cpu import SCHEDULER_MONITOR, cpu_threshold_alerts, cpu_timeline
from fleetwatch.reports.workload import query_stat_deltas
from fleetwatch.sources.html import html_escape
from fleetwatch.sources.tables import read_table


def _next_snapshot(stats: DataFrame, alerts: DataFrame) -> DataFrame:
    """For each alert window, the server's first statistics snapshot at or after the window end
    (its increments cover the window). A running minimum over snapshot and alert times ordered
    newest first, per server; only distinct snapshot times enter the window."""
    snaps = stats.select("server_name", F.col("collected_at").alias("t"), F.lit(True).alias("_snap")).distinct()
    ends = alerts.select("server_name", F.col("window_end").alias("t"), F.lit(False).alias("_snap"))
    w = (Window.partitionBy("server_name").orderBy(F.col("t").desc(), F.col("_snap").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = snaps.unionByName(ends).withColumn("_next", F.min(F.when(F.col("_snap"), F.col("t"))).over(w))
    return both.where(~F.col("_snap")).select("server_name", F.col("t").alias("window_end"),
                                              F.col("_next").alias("snapshot_time")).distinct()


def cpu_alert_report(records: DataFrame, stats: DataFrame, plans: DataFrame, indexes: DataFrame,
                     seconds: int = 300, above: int = 60, k: int = 5) -> DataFrame:
    """Per CPU alert window (latest load above ``above`` percent): the ``k`` statements with the
    most CPU in the statistics interval covering the window, each with its missing-index advice,
    rendered as an escaped HTML report."""
    alerts = cpu_threshold_alerts(records, seconds, above)
    cover = _next_snapshot(stats, alerts)
    # only the covering samples and the samples just before them are needed for the increments
    times = stats.select("server_name", "collected_at").distinct()
    w = Window.partitionBy("server_name").orderBy("collected_at")
    times = times.withColumn("_prev", F.lag("collected_at").over(w))
    covering = times.join(cover.select("server_name", F.col("snapshot_time").alias("collected_at")),
                          ["server_name", "collected_at"], "left_semi")
    wanted = covering.select("server_name", F.explode(F.array("collected_at", "_prev")).alias("collected_at")) \
        .where(F.col("collected_at").isNotNull())
    stats = stats.join(wanted.distinct(), ["server_name", "collected_at"], "left_semi")
    deltas = query_stat_deltas(stats).select(
        "server_name", F.col("interval_end").alias("snapshot_time"), "plan_handle", "statement_start_offset",
        "query_hash", "executions", "worker_time")
    # a statement cached since the sample before has no increment: all its work fell into the interval
    fresh = stats.join(covering, ["server_name", "collected_at"]).where(F.col("creation_time") > F.col("_prev")).select(
        "server_name", F.col("collected_at").alias("snapshot_time"), "plan_handle", "statement_start_offset", "query_hash",
        F.col("execution_count").alias("executions"), F.col("total_worker_time").alias("worker_time"))
    entry = ["server_name", "snapshot_time", "plan_handle", "statement_start_offset"]
    deltas = deltas.unionByName(fresh.dropDuplicates(entry).join(deltas, entry, "left_anti"))
    per_alert = alerts.join(cover, ["server_name", "window_end"]).join(deltas, ["server_name", "snapshot_time"])
    top = top_k(per_alert, ["server_name", "window_start"],
                [F.col("worker_time").desc(), F.col("plan_handle"), F.col("statement_start_offset")], k,
                rank_col="rank")
    advice = (missing_index_advice(plans, indexes).groupBy("server_name", "plan_handle")
              .agg(F.array_join(F.sort_array(F.collect_set("create_statement")), "; ").alias("advice")))
    top = top.join(advice, ["server_name", "plan_handle"], "left")
    cells = ["rank", "query_hash", "plan_handle", "executions", "worker_time", "advice"]
    row = F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), html_escape(F.col(c)), F.lit("</td>")) for c in cells],
                   F.lit("</tr>"))
    grouped = top.groupBy("server_name", "window_start", "window_end", "last_load", "max_load").agg(
        F.count("*").alias("statements"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", row.alias("r")))), lambda x: x["r"]),
                     "").alias("_rows"))
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in cells) + "</tr>"
    title = F.concat(F.lit("<h2>CPU "), F.col("last_load").cast("string"), F.lit("% on "),
                     html_escape(F.col("server_name")), F.lit(" at "), F.col("window_start").cast("string"),
                     F.lit("</h2>"))
    out = alerts.join(grouped.drop("last_load", "max_load", "window_end"), ["server_name", "window_start"], "left")
    return out.select("server_name", "window_start", "window_end", "last_load", "max_load",
                      F.coalesce("statements", F.lit(0)).alias("statements"),
                      F.concat(title, F.lit("<table>"), F.lit(header), F.coalesce("_rows", F.lit("")),
                               F.lit("</table>")).alias("html"))


_MEMORY = T.StructType([
    T.StructField("SchedulerMonitorEvent", T.StructType([
        T.StructField("SystemHealth", T.StructType([T.StructField("MemoryUtilization", T.StringType())])),
    ])),
])


def scheduler_gauges(reports: DataFrame) -> DataFrame:
    """Per server, from its newest sample of the schedulers that run user work (ids under 255): how many there
    are, and the tasks that are ready but wait for a CPU or for a worker."""
    each = elements(reports, "scheduler_samples", ["server_name"]).where(F.col("scheduler_id") < 255)
    at = each.groupBy("server_name", "collected_at").agg(
        F.count_distinct("scheduler_id").alias("schedulers"), F.sum("runnable_tasks_count").alias("runnable_tasks"),
        F.sum("work_queue_count").alias("queued_tasks"))
    return top_k(at, ["server_name"], [F.col("collected_at").desc()], 1).drop("collected_at")


def memory_gauges(reports: DataFrame) -> DataFrame:
    """Per server, the newest counters of memory: the shortest page life expectancy of its memory nodes in
    seconds, and queries that wait for memory."""
    c = elements(reports, "perf_counters", ["server_name"])
    newest = c.groupBy("server_name", "object_name", "counter_name", "instance_name").agg(F.max_by("cntr_value", "collected_at").alias("v"))
    value = lambda name, how: how(F.when(F.col("counter_name") == name, F.col("v")))
    return newest.groupBy("server_name").agg(value("Page life expectancy", F.min).alias("page_life_expectancy"),
                                             value("Memory Grants Pending", F.max).alias("memory_grants_pending"))


def pressure_gauges(servers: DataFrame, records: DataFrame, reports: DataFrame, cpu_busy: int = 80,
                    page_life_per_4gb: int = 300) -> DataFrame:
    """Per server: engine, other and idle CPU and memory utilization (percent of committed memory in the
    working set) from its newest health record, the gauges of its schedulers and memory, and what they mean.

    ``cpu_pressure``: the CPUs are over ``cpu_busy`` percent busy. ``scheduler_pressure``: more tasks than
    schedulers wait for a CPU, or any waits for a worker. ``memory_pressure``: memory was paged out, queries
    wait for memory, or pages stay cached for less than ``page_life_per_4gb`` seconds per 4 GB of memory."""
    tl = cpu_timeline(records)
    newest = top_k(tl, ["server_name"], [F.col("event_time").desc(), F.col("record_id").desc()], 1)
    mem = (records.where(F.col("ring_buffer_type") == SCHEDULER_MONITOR)
           .groupBy("server_name", "record_id").agg(F.max_by("record", "collected_at").alias("record"))
           .select("server_name", "record_id",
                   F.from_xml("record", _MEMORY, {"mode": "PERMISSIVE"})
                   ["SchedulerMonitorEvent"]["SystemHealth"]["MemoryUtilization"].try_cast("int")
                   .alias("memory_utilization")))
    srv = servers.dropDuplicates(["server_name"]).select("server_name", "cpu_count", "memory_mb")
    j = newest.join(mem, ["server_name", "record_id"], "left")
    for more in (srv, scheduler_gauges(reports), memory_gauges(reports)):
        j = j.join(more, "server_name", "left")
    return j.select("server_name", "cpu_count", "memory_mb", "event_time", "sql_cpu", "other_cpu", "system_idle",
                    "memory_utilization", "schedulers", "runnable_tasks", "queued_tasks", "page_life_expectancy", "memory_grants_pending",
                    ((F.lit(100) - F.col("system_idle")) > cpu_busy).alias("cpu_pressure"),
                    ((F.col("runnable_tasks") > F.col("schedulers")) | (F.col("queued_tasks") > 0)).alias("scheduler_pressure"),
                    ((F.col("memory_utilization") < 100) | (F.col("memory_grants_pending") > 0)
                     | (F.col("page_life_expectancy") * 4096 < F.col("memory_mb") * page_life_per_4gb)).alias("memory_pressure"))


def run_cpu_alert_report(spark: SparkSession, tables: str) -> DataFrame:
    return cpu_alert_report(read_table(spark, tables, "cpu_ring_buffer"), read_table(spark, tables, "query_stat_snapshots"),
                            read_table(spark, tables, "plan_cache"), read_table(spark, tables, "index_snapshots"))


def run_pressure_gauges(spark: SparkSession, tables: str) -> DataFrame:
    return pressure_gauges(*[read_table(spark, tables, t) for t in ("fleet_servers", "cpu_ring_buffer", "server_reports")])


def metric_number(text) -> F.Column:
    """The number a metric's text value starts with ('37.5%' -> 37.5, '1,204 /sec' -> 1204.0);
    NULL when it does not start with one."""
    t = F.regexp_replace(F.trim(text if not isinstance(text, str) else F.col(text)), ",", "")
    m = r"^([-+]?[0-9]*\.?[0-9]+)"
    return F.when(t.rlike(m), F.regexp_extract(t, m, 1).cast("double"))


def daily_metrics(reports: DataFrame) -> DataFrame:
    """Named health metrics per server and day, with the number that each text value starts with, for trend
    reports. Of several values on a day the newest counts; findings without a number keep their text."""
    found = elements(reports, "health_findings", ["server_name"]).withColumn("day", F.to_date("check_date"))
    latest = found.groupBy("server_name", "day", F.col("finding").alias("metric")).agg(
        F.max(F.struct("check_date", "details")).alias("_last"), F.count("*").alias("samples"))
    return latest.select("server_name", "day", "metric", metric_number(F.col("_last.details")).alias("value"),
                         F.col("_last.details").alias("details"), "samples")


def run_daily_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return daily_metrics(read_table(spark, tables, "server_reports"))
