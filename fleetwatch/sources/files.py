"""File sources and sinks: one binary value per file in, one file per row out."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.session import work_dir
from fleetwatch.sources.tables import read_table


def read_blobs(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every file under ``folder`` as one row: file name, path, size in bytes, modification time
    and content. Files are read by executors in parallel; nothing passes through the driver."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    return df.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "path",
                     F.col("length").alias("size_bytes"), "modificationTime", "content")


def safe_file_name(c) -> F.Column:
    """Every character outside [A-Za-z0-9._-] replaced by '_'."""
    return F.regexp_replace(c, r"[^A-Za-z0-9._-]", "_")


def _writer(folder: str, name_col: str, content_col: str, keep: list):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            sizes = []
            for name, content in zip(pdf[name_col], pdf[content_col]):
                data = content.encode("utf-8") if isinstance(content, str) else bytes(content)
                with filesystem.open_output_stream(f"{root.rstrip('/')}/{name}") as fh:
                    fh.write(data)
                sizes.append(len(data))
            out = pdf[keep].copy()
            out["bytes"] = pd.Series(sizes, dtype="int64")
            yield out
    return write


def write_blobs(df: DataFrame, name_col: str, content_col: str, folder: str) -> DataFrame:
    """Write each row's ``content_col`` (text as UTF-8, or binary) to its own file named by
    ``name_col`` in ``folder``, overwriting older files, and return a manifest of the other columns
    with ``bytes`` written.

    Names are sanitized (characters outside [A-Za-z0-9._-] become '_'); two rows mapping to one
    file name are an error, found before anything is written. Executors write in parallel.
    """
    named = df.withColumn(name_col, safe_file_name(F.col(name_col))).checkpoint(eager=True)
    clashes = named.groupBy(name_col).count().where(F.col("count") > 1).limit(5).collect()
    if clashes:
        raise ValueError(f"file names used by more than one row: {[r[name_col] for r in clashes]}")
    keep = [c for c in named.columns if c != content_col]
    schema = T.StructType([f for f in named.schema.fields if f.name in keep] + [T.StructField("bytes", T.LongType())])
    return named.mapInPandas(_writer(folder, name_col, content_col, keep), schema).checkpoint(eager=True)


def export_plan_files(plans: DataFrame, folder: str) -> DataFrame:
    """Write each distinct cached plan (newest row per server and plan handle, when it has XML) to
    its own ``.sqlplan`` file in ``folder`` (overwriting older files) and return the manifest:
    server, plan handle, file name and bytes. The file name is the sanitized server name, '_', the
    plan handle and '.sqlplan'."""
    newest = plans.groupBy("server_name", "plan_handle").agg(
        F.max_by("query_plan", "collected_at").alias("query_plan")).where(F.col("query_plan").isNotNull())
    named = newest.withColumn("file_name", F.concat(safe_file_name(F.col("server_name")), F.lit("_"),
                                                    F.col("plan_handle"), F.lit(".sqlplan")))
    return write_blobs(named, "file_name", "query_plan", folder).select("server_name", "plan_handle", "file_name",
                                                                       "bytes")


def run_export_plan_files(spark: SparkSession, tables: str) -> DataFrame:
    return export_plan_files(read_table(spark, tables, "plan_cache"), os.path.join(work_dir(spark, "plan-files")))
