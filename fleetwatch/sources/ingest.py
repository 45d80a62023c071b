"""Ingest jobs: exports read with their declared schema, validated, de-duplicated and appended
to date-partitioned history tables; invalid rows are set aside with a reason."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetwatch.functions.text import statement_text, utf16_length
from fleetwatch.functions.time import col_
from fleetwatch.operators.events import SOURCE_COLUMNS, event_key, shred_events
from fleetwatch.operators.nested import elements
from fleetwatch.session import work_dir
from fleetwatch.sources.storage import append_batch, note_partitions, read_batches, read_declared, write_quarantine
from fleetwatch.sources.tables import read_telemetry, table_path


def batch_id_for(path: str) -> str:
    """A stable batch id derived from the input location, so a rerun of the same files replaces
    its own batch."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:16] if "://" not in path else \
        hashlib.sha1(path.encode()).hexdigest()[:16]


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first failing rule, NULL when the row passes all rules."""
    expr = None
    for failing, reason in rules:
        expr = F.when(failing, F.lit(reason)) if expr is None else expr.when(failing, F.lit(reason))
    return expr


def null_and_negative_rules(df: DataFrame, counters: Sequence[str], required: Sequence[str] | None = None):
    required = df.columns if required is None else required
    rules = [(col_(c).isNull(), f"null {c}") for c in required]
    rules += [(col_(c) < 0, f"negative {c}") for c in counters]
    return rules


def ingest_table(df: DataFrame, out: str, key: Sequence[str], date_col: str, date_expr: Column,
                 rules, batch_id: str, columns: Sequence[str] | None = None) -> StructType:
    """Validate, set aside, de-duplicate and append one batch. Returns the stored table's schema."""
    checked = df.withColumn("reason", first_failure(rules))
    write_quarantine(checked.where(F.col("reason").isNotNull()), out + "_quarantine", batch_id)
    good = checked.where(F.col("reason").isNull()).drop("reason").withColumn(date_col, date_expr)
    if columns is not None:
        good = good.select(*columns)
    append_batch(good, out, key, [date_col], batch_id, correctable=True)
    return good.schema


def read_history(spark: SparkSession, out: str, columns: Sequence[str], schema: StructType) -> DataFrame:
    """The table's ``columns``, the last of which is the date it is partitioned by."""
    return read_batches(spark, out, schema, [columns[-1]]).select(*columns)


WAIT_COUNTERS = ["waiting_tasks_count", "wait_time_ms", "max_wait_time_ms", "signal_wait_time_ms"]
WAIT_KEY = ["server_name", "collected_at", "wait_type"]


def ingest_wait_snapshots(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Append exported wait snapshots to the history table at ``out`` (partitioned by date)."""
    df = read_telemetry(spark, source, "wait_snapshots", fmt)
    cols = [*df.columns, "collected_date"]
    schema = ingest_table(df, out, WAIT_KEY, "collected_date", F.to_date("collected_at"),
                 null_and_negative_rules(df, WAIT_COUNTERS), batch_id_for(source), cols)
    return read_history(spark, out, cols, schema)


IO_COUNTERS = ["sample_ms", "num_of_reads", "num_of_bytes_read", "io_stall_read_ms", "num_of_writes",
               "num_of_bytes_written", "io_stall_write_ms", "io_stall", "size_on_disk_bytes"]
IO_KEY = ["server_name", "collected_at", "database_id", "file_id"]


def ingest_file_io_snapshots(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Append exported per-file I/O snapshots to the history table at ``out``."""
    df = read_telemetry(spark, source, "file_io_snapshots", fmt)
    rules = null_and_negative_rules(df, IO_COUNTERS)
    rules.append((~F.col("file_type").isin("ROWS", "LOG"), "invalid file_type"))
    cols = [*df.columns, "collected_date"]
    schema = ingest_table(df, out, IO_KEY, "collected_date", F.to_date("collected_at"), rules, batch_id_for(source), cols)
    return read_history(spark, out, cols, schema)


STAT_COUNTERS = ["execution_count", "total_worker_time", "total_elapsed_time", "total_logical_reads",
                 "total_physical_reads", "total_logical_writes"]
STAT_KEY = ["server_name", "collected_at", "plan_handle", "statement_start_offset", "statement_end_offset"]
STAT_COLUMNS = ["server_name", "collected_at", "sql_handle", "plan_handle", "query_hash", "query_plan_hash",
                "database_id", "object_id", "statement_start_offset", "statement_end_offset", "creation_time",
                "last_execution_time", "execution_count", "total_worker_time", "total_elapsed_time",
                "total_logical_reads", "total_physical_reads", "total_logical_writes", "statement_text",
                "collected_date"]


def ingest_query_stats(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Append plan-cache statement statistics with each statement cut out of its batch."""
    df = read_telemetry(spark, source, "query_stat_snapshots", fmt)
    rules = [(F.col(c) < 0, f"negative {c}") for c in STAT_COUNTERS]
    rules.append((F.col("batch_text").isNotNull()
                  & (F.floor(F.col("statement_start_offset") / 2) >= utf16_length("batch_text")),
                  "start offset beyond the text"))
    df = df.withColumn("statement_text",
                       statement_text("batch_text", "statement_start_offset", "statement_end_offset"))
    schema = ingest_table(df, out, STAT_KEY, "collected_date", F.to_date("collected_at"), rules,
                 batch_id_for(source), STAT_COLUMNS)
    return read_history(spark, out, STAT_COLUMNS, schema)


LOG_COLUMNS = ["server_name", "log_date", "process_info", "text", "log_file", "log_day"]


def read_logs(spark: SparkSession, source: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Read rotated log exports, skipping files that cannot be read.

    Returns (lines, unreadable): ``unreadable`` lists the files under ``source`` that yielded no
    rows because they could not be read (or were empty).
    """
    lines = read_telemetry(spark, source, "error_log_lines", fmt, {"ignoreCorruptFiles": "true"})
    # this path is percent-encoded, the file listing's is not
    lines = lines.withColumn("_file", F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select(F.col("path").alias("_file"), "length"))
    seen = lines.select("_file").distinct()
    unreadable = files.join(seen, "_file", "left_anti").withColumnRenamed("_file", "path")
    return lines.drop("_file"), unreadable


def ingest_error_log(spark: SparkSession, source: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Append error-log lines to a table partitioned by log day. Lines keep their blanks and
    repeats (logs repeat lines); lines without a date or text are set aside; unreadable files
    are written to ``<out>_unreadable``."""
    lines, unreadable = read_logs(spark, source, fmt)
    bid = batch_id_for(source)
    unreadable.withColumn("batch", F.lit(bid)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out + "_unreadable")
    rules = [(F.col("log_date").isNull(), "null log_date"), (F.col("text").isNull(), "null text")]
    checked = lines.withColumn("reason", first_failure(rules))
    write_quarantine(checked.where(F.col("reason").isNotNull()), out + "_quarantine", bid)
    good = checked.where(F.col("reason").isNull()).drop("reason").withColumn("log_day", F.to_date("log_date"))
    good = good.withColumn("batch", F.lit(bid)).checkpoint(eager=True)
    (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_day", "batch").parquet(out))
    note_partitions(good, out, ["log_day"], bid)
    return read_history(spark, out, LOG_COLUMNS, good.schema)


XE_COLUMNS = ["server_name", "event_name", "event_time", "database_name", "session_id", "client_hostname",
              "client_app_name", "username", "duration", "cpu_time", "logical_reads", "physical_reads", "writes",
              "row_count", "result", "statement", "query_hash", "error_number", "severity", "message", "wait_type",
              "event_date"]


def ingest_xe_events(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Parse exported event XML into typed rows partitioned by UTC event date. Repeated exports
    count once; malformed documents are set aside with their source columns."""
    xe = read_telemetry(spark, source, "xe_events")
    ev = shred_events(xe, keep_document=True).withColumn("_event_key", event_key(SOURCE_COLUMNS))
    bid = batch_id_for(source)
    bad = ev.where(F.col("malformed")).select(*SOURCE_COLUMNS, F.lit("malformed XML").alias("reason"))
    write_quarantine(bad, out + "_quarantine", bid)
    good = ev.where(~F.col("malformed")).select(*XE_COLUMNS, "_event_key")
    append_batch(good, out, ["_event_key"], ["event_date"], bid, correctable=True)
    return read_history(spark, out, XE_COLUMNS, good.schema)


def ingest_server_reports(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Load the daily server reports into one history table per list column, ``<out>/<list name>``, partitioned by
    the report's date: one row per distinct element of a report, with the report's server and time.

    Returns the account of the load: per list and date with elements, the servers that have any, the rows
    written and the repeats dropped. A rerun replaces its own rows and returns the same."""
    reports, bid, accounts = read_telemetry(spark, source, "server_reports"), batch_id_for(source), []
    for name in [f.name for f in reports.schema if isinstance(f.dataType, ArrayType)]:
        dated = lambda df: df.withColumn("report_date", F.to_date("report_time"))
        rows = dated(elements(reports, name)).withColumn("batch", F.lit(bid))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date", "batch")
         .parquet(f"{out}/{name}"))
        written = read_declared(spark, f"{out}/{name}", rows.schema).where(F.col("batch") == bid)
        read = dated(reports.where(F.size(name) > 0)).groupBy("report_date").agg(F.sum(F.size(name)).alias("_read"))
        kept = written.groupBy("report_date").agg(F.count_distinct("server_name").alias("servers"), F.count("*").alias("rows_written"))
        accounts.append(read.join(kept, "report_date").select(F.lit(name).alias("list_name"), "report_date", "servers", "rows_written",
                                                             (F.col("_read") - F.col("rows_written")).alias("repeats_dropped")))
    return reduce(DataFrame.unionByName, accounts)


def _run(spark, tables, name, fn):
    return fn(spark, table_path(tables, name), work_dir(spark, name.replace("_", "-")))


def run_ingest_wait_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "wait_snapshots", ingest_wait_snapshots)


def run_ingest_file_io_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "file_io_snapshots", ingest_file_io_snapshots)


def run_ingest_query_stats(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "query_stat_snapshots", ingest_query_stats)


def run_ingest_error_log(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "error_log_lines", ingest_error_log)


def run_ingest_xe_events(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "xe_events", ingest_xe_events)




def append_snapshot(df: DataFrame, out: str, key: Sequence[str], collected_at=None, batch_id: str | None = None,
                    ts: str = "collected_at") -> None:
    """Keep a sample of a live view in the history table at ``out``: rows are stamped with the
    sample time (``collected_at``, when the rows do not carry one), partitioned by its date, and a
    rerun of the same sample replaces its own rows."""
    from fleetwatch.functions.time import ntz

    if collected_at is not None:
        df = df.withColumn(ts, ntz(collected_at))
    bid = batch_id or (str(collected_at) if collected_at is not None else "sample")
    append_batch(df.withColumn("collected_date", F.to_date(ts)), out, [*key, ts], ["collected_date"],
                 hashlib.sha1(bid.encode()).hexdigest()[:16], correctable=True)


def run_ingest_server_reports(spark: SparkSession, tables: str) -> DataFrame:
    return _run(spark, tables, "server_reports", ingest_server_reports)
