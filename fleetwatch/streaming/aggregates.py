"""Continuous aggregates that stay exact under late and out-of-order rows.

Rows of each micro-batch are stored idempotently; then the results of every key the micro-batch
touches are recomputed from the stored rows with the batch report's own code and appended as a
new version. The current result is the newest version of each key. Nothing is dropped as late:
a late row simply touches (and corrects) an older key. Recomputation reads only the stored rows
of the touched keys (plus neighbours where a definition needs them).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.time import utc_date
from fleetwatch.operators.relational import tick_time
from fleetwatch.reports.cpu import (
    SCHEDULER_MONITOR, WINDOW_SIZES, cpu_sliding_load, cpu_timeline, sliding_load, sliding_windows, threshold_windows,
)
from fleetwatch.reports.events import error_window_counts
from fleetwatch.reports.waits import WAIT_KEY, wait_deltas
from fleetwatch.schemas import TABLES
from fleetwatch.session import work_dir
from fleetwatch.sources.storage import read_declared
from fleetwatch.sources.tables import table_path
from fleetwatch.streaming.captures import captured_schema, error_events_transform, store_events
from fleetwatch.streaming.runtime import (
    append_new_rows,
    append_versions,
    file_stream,
    latest_versions,
    partition_days,
    read_days,
    run_to_completion,
    window_days,
)


def error_rate_windows_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              minutes: int = 5, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reported errors (severity > 10) per server in tumbling event-time windows, continuously."""
    events_path, results_path = f"{out}/events", f"{out}/windows"
    transform = error_events_transform()
    window = F.window("event_time", f"{minutes} minutes")
    schema = captured_schema(spark, transform).add("_day", "string")

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = store_events(batch, transform, events_path, batch_id).select("server_name", window.alias("w"))
        touched = rows.select("server_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).distinct()
        stored = read_days(spark, events_path, window_days(touched, utc_date), schema)
        counts = error_window_counts(stored, minutes).join(touched, ["server_name", "window_start"], "left_semi")
        append_versions(counts, results_path, batch_id)

    run_to_completion(file_stream(spark, source, "xe_events", max_files_per_trigger), process, checkpoint)
    result = error_window_counts(spark.createDataFrame([], schema), minutes).schema
    return latest_versions(spark, results_path, ["server_name", "window_start"], result)


def _id_range(df: DataFrame) -> Column:
    """Whether a record's number lies between the smallest and largest of ``df``; prunes the scan."""
    return F.col("record_id").between(*[F.lit(x) for x in df.agg(F.min("record_id"), F.max("record_id")).first()])


def _store_records(batch: DataFrame, path: str, batch_id: int, windows: Callable[[DataFrame], DataFrame],
                   keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch's health records by the day of their event time. Returns the windows to
    recompute (``keys`` and window_end) and the stored records to do it from.

    A later collection of a record may place it in another window, near or far. So every window that
    a record of the micro-batch is or was in is recomputed, from all collections of all records ever
    placed in one of them."""
    spark, record = batch.sparkSession, ["server_name", "record_id"]
    time = tick_time("collected_at", "ms_ticks", "timestamp_ticks")
    rows = batch.where(F.col("ring_buffer_type") == SCHEDULER_MONITOR).withColumn("event_time", time)
    rows = rows.withColumn("_day", F.coalesce(F.to_date("event_time").cast("string"), F.lit("none")))
    append_new_rows(rows, path, [*record, "collected_at"], ["_day"], batch_id)
    stored = read_declared(spark, path, rows.schema)
    again = stored.where(_id_range(rows)).join(rows.select(*record).distinct(), record, "left_semi")
    touched = windows(again).select(*keys, "window_end").distinct().checkpoint(eager=True)
    near = windows(stored.where(F.col("_day").isin(window_days(touched)))).join(touched, keys, "left_semi")
    near = near.select(*record).distinct().checkpoint(eager=True)
    return touched, stored.where(_id_range(near)).join(near, record, "left_semi").drop("event_time", "_day")


def cpu_threshold_alerts_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                                seconds: int = 300, above: int = 60,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """CPU alerts per server and tumbling window computed over a stream of health-record exports.

    Each window's result (alerting or not) is recomputed whenever a record of it arrives, so a late
    record that becomes a window's latest sample corrects the alert. Records are collected again
    and again; the latest collection of a record decides, as in the timeline.
    """
    rows_path, results_path = f"{out}/records", f"{out}/windows"
    keys = ["server_name", "window_start"]
    window = F.window("event_time", f"{seconds} seconds")

    def windows(df: DataFrame) -> DataFrame:
        return df.withColumn("w", window).select("*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))

    def process(batch: DataFrame, batch_id: int) -> None:
        touched, records = _store_records(batch, rows_path, batch_id, windows, keys)
        result = threshold_windows(cpu_timeline(records), seconds, above)
        # a window that lost its only record gets a version without values
        append_versions(touched.join(result.drop("window_end"), keys, "left"), results_path, batch_id)

    run_to_completion(file_stream(spark, source, "cpu_ring_buffer", max_files_per_trigger), process, checkpoint)
    result = threshold_windows(cpu_timeline(spark.createDataFrame([], TABLES["cpu_ring_buffer"])), seconds, above)
    return latest_versions(spark, results_path, keys, result.schema).where(F.col("alert")).drop("alert")


def cpu_sliding_load_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            lengths=WINDOW_SIZES, slide: int = 10,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Sliding-window engine CPU per server, continuously. The windows a micro-batch's records fall
    in are recomputed from the stored records, so late records and later collections of a record
    correct the windows."""
    rows_path, results_path = f"{out}/records", f"{out}/windows"
    keys = ["server_name", "window_minutes", "window_start"]

    def windows(df: DataFrame) -> DataFrame:
        return sliding_windows(df, "event_time", lengths, slide)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched, records = _store_records(batch, rows_path, batch_id, windows, keys)
        result = sliding_load(windows(cpu_timeline(records)))
        append_versions(touched.join(result.drop("window_end"), keys, "left"), results_path, batch_id)

    run_to_completion(file_stream(spark, source, "cpu_ring_buffer", max_files_per_trigger), process, checkpoint)
    result = cpu_sliding_load(spark.createDataFrame([], TABLES["cpu_ring_buffer"]), lengths, slide)
    return latest_versions(spark, results_path, keys, result.schema).where("samples is not null")


def wait_deltas_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Wait-counter increments computed as snapshots arrive, in any order and possibly twice.

    The stored snapshots, and a small table of each server's sample times, are the keyed state. For
    each newly arrived sample time t of a server, the increments ending at t (from its true
    predecessor) and at its successor (now from t) are recomputed from the three samples
    involved; the superseded pairing of the successor is replaced by the newer version.
    """
    from pyspark.sql import Window

    snaps_path, times_path, results_path = f"{out}/snapshots", f"{out}/times", f"{out}/deltas"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(WAIT_KEY).withColumn("_day", F.to_date("collected_at").cast("string"))
        append_new_rows(rows, snaps_path, WAIT_KEY, ["_day"], batch_id)
        arrived = rows.select("server_name", F.col("collected_at").alias("t")).distinct()
        times = rows.select("server_name", "collected_at", F.date_format("collected_at", "yyyy-MM").alias("_month"))
        append_new_rows(times, times_path, ["server_name", "collected_at"], ["_month"], batch_id)
        known = (spark.read.parquet(times_path).join(arrived.select("server_name").distinct(), "server_name",
                                                     "left_semi").select("server_name", "collected_at"))
        w = Window.partitionBy("server_name").orderBy("collected_at")
        around = known.select("server_name", F.col("collected_at").alias("t"),
                              F.lag("collected_at").over(w).alias("prev"), F.lead("collected_at").over(w).alias("next"))
        around = around.join(arrived, ["server_name", "t"], "left_semi").checkpoint(eager=True)
        needed = around.select("server_name", F.explode(F.array("prev", "t", "next")).alias("collected_at")) \
            .where(F.col("collected_at").isNotNull()).distinct()
        ends = around.select("server_name", F.explode(F.array("t", "next")).alias("interval_end")) \
            .where(F.col("interval_end").isNotNull()).distinct()
        stored = read_days(spark, snaps_path, partition_days(needed, "collected_at"), rows.schema).drop("_day")
        subset = stored.join(needed, ["server_name", "collected_at"], "left_semi")
        deltas = wait_deltas(subset).join(ends, ["server_name", "interval_end"], "left_semi")
        append_versions(deltas, results_path, batch_id)

    run_to_completion(file_stream(spark, source, "wait_snapshots", max_files_per_trigger), process, checkpoint)
    cur = latest_versions(spark, results_path, ["server_name", "interval_end", "wait_type"],
                          wait_deltas(spark.createDataFrame([], TABLES["wait_snapshots"])).schema)
    return cur.select("server_name", "interval_start", "interval_end", "wait_type", "waiting_tasks_delta",
                      "wait_time_ms_delta", "signal_wait_time_ms_delta", "is_new", "was_reset")


def _run(spark, tables, table, name, fn):
    d = work_dir(spark, name)
    return fn(spark, table_path(tables, table), f"{d}/out", f"{d}/checkpoint")


def run_error_rate_windows(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "xe_events", "error-rate", error_rate_windows_stream)


def run_cpu_threshold_alerts(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "cpu_ring_buffer", "cpu-alerts", cpu_threshold_alerts_stream)


def run_cpu_sliding_load_stream(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "cpu_ring_buffer", "cpu-sliding", cpu_sliding_load_stream)


def run_stream_wait_deltas(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "wait_snapshots", "wait-deltas", wait_deltas_stream)
