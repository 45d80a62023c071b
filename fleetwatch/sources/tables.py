"""Typed scans of exported system views and history tables."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives under ``base``: ``<base>/<name>.parquet`` or ``<base>/<name>``."""
    single = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(single):
        return single
    return os.path.join(base, name)


def read_telemetry(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Scan ``path`` in format ``fmt`` with the declared schema of ``table``.

    Parquet, CSV and JSON exports are all read with the same declared schema so that types never
    depend on the data; CSV exports are expected to carry a header.
    """
    schema = TABLES[table]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one telemetry or order-entry table from the folder ``base``."""
    return read_telemetry(spark, table_path(base, name), name)


def read_fleet(spark: SparkSession, sources: dict[str, str] | Iterable[str], table: str,
               fmt: str = "parquet") -> DataFrame:
    """Union the same table exported from several servers or collectors.

    ``sources`` maps an origin label to a path (or is a list of paths, labelled by path).
    Each row is tagged with ``source`` so the origin of every row stays visible.
    """
    items = sources.items() if isinstance(sources, dict) else [(p, p) for p in sources]
    frames = [read_telemetry(spark, path, table, fmt).withColumn("source", F.lit(label))
              for label, path in items]
    if not frames:
        raise ValueError("no sources given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_event_files(spark: SparkSession, path: str, server_name: str | None = None) -> DataFrame:
    """Exported extended-event XML files (``event`` elements, possibly wrapped in a ring-buffer or
    file target element) as typed event rows, one per event, with the file each came from.

    The XML source splits and parses the files on executors; documents that do not parse are
    flagged ``malformed`` instead of failing the job.
    """
    from pyspark.sql import types as T

    from fleetwatch.functions.time import utc_date
    from fleetwatch.functions.xml import EVENT_XML_SCHEMA
    from fleetwatch.operators.events import typed_event_columns

    schema = T.StructType([*EVENT_XML_SCHEMA.fields, T.StructField("_timestamp", T.StringType())])
    raw = (spark.read.format("xml").schema(schema).option("rowTag", "event").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record").option("ignoreSurroundingSpaces", "false")
           .load(path))
    ev = raw.select(F.lit(server_name).cast("string").alias("server_name"),
                    F.col("_metadata.file_path").alias("file_name"),
                    F.col("_name").alias("event_name"),
                    F.to_timestamp("_timestamp").alias("event_time"),
                    F.struct("_name", "data", "action", "_corrupt_record").alias("_x"))
    return ev.select("server_name", "file_name", "event_name", "event_time", *typed_event_columns("_x"),
                     utc_date("event_time").alias("event_date"))
