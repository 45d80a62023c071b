"""Table folders on the shared file system: idempotent batch appends and versioned upserts.

Only the public DataFrame writer and the Hadoop FileSystem API (for listing folders) are used, so
the same code runs on local disk, HDFS or object stores.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with a known schema; empty while nothing has been written to it."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _partition(partition_by: Sequence[str]) -> Column:
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partition_by])


def note_partitions(df: DataFrame, path: str, partition_by: Sequence[str], batch_id: str) -> None:
    """Note beside the table at ``path`` which partitions the batch ``df`` has now."""
    spark = df.sparkSession
    parts = [r[0] for r in df.select(_partition(partition_by)).distinct().collect()]  # a batch has a handful of dates
    note = spark.createDataFrame([(batch_id, time.time_ns(), parts)], "batch string, noted_at long, parts array<string>")
    note.coalesce(1).write.mode("append").parquet(f"{path}_batches")


def read_batches(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str]) -> DataFrame:
    """The rows at ``path`` without partitions that a corrected rerun of their batch no longer had."""
    rows = read_declared(spark, path, schema if "batch" in schema.names else StructType([*schema.fields, StructField("batch", StringType())]))
    if not path_exists(spark, f"{path}_batches"):
        return rows
    notes = spark.read.parquet(f"{path}_batches").groupBy("batch").agg(F.max_by("parts", "noted_at").alias("parts"))
    current = notes.select("batch", F.explode("parts").alias("_part"))
    return rows.withColumn("_part", _partition(partition_by)).join(current, ["batch", "_part"], "left_semi").drop("_part")


def append_batch(df: DataFrame, path: str, key: Sequence[str], partition_by: Sequence[str],
                 batch_id: str, correctable: bool = False) -> None:
    """Append one batch to a partitioned table so that re-running the batch replaces its own rows.

    Rows land in partitions (``partition_by``..., batch=<batch_id>) written with dynamic partition
    overwrite: a rerun or a restart after a failure rewrites exactly this batch's partitions. Rows
    whose ``key`` is already stored by another batch are not written again, so a row exported
    twice in different batches is stored once. The key must determine the partition values (a
    date derived from a key column), so only the partitions this batch touches are read back; the
    batch is materialized in the checkpoint folder first, so the write never reads the folder it
    replaces.

    With ``correctable`` a rerun may also have fewer partitions than before: those it has are noted, and
    ``read_batches`` leaves out the others.
    """
    spark = df.sparkSession
    out = df.dropDuplicates(list(key)).withColumn("batch", F.lit(batch_id)).checkpoint(eager=True)
    if path_exists(spark, path):
        # a handful of partition values per batch (dates); they prune the stored table statically
        touched = out.select(*[F.col(c).cast("string").alias(c) for c in partition_by]).distinct().collect()
        cond = F.lit(False)
        for row in touched:
            match = F.lit(True)
            for c in partition_by:
                v = row[c]
                match = match & (F.col(c).isNull() if v is None else (F.col(c).cast("string") == v))
            cond = cond | match
        # a table whose batches had no rows so far has no files to take a schema from
        stored = read_batches(spark, path, out.schema, partition_by).where(cond & (F.col("batch") != batch_id)).select(*key)
        out = out.join(stored, list(key), "left_anti").checkpoint(eager=True)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch").parquet(path))
    if correctable:
        note_partitions(out, path, partition_by, batch_id)


def write_quarantine(df: DataFrame, path: str, batch_id: str) -> None:
    """Replace this batch's set-aside rows (with their reason) in the quarantine folder."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def current_version(spark: SparkSession, path: str) -> int | None:
    """Highest committed version of a versioned table folder (``version=<n>`` with _SUCCESS)."""
    best = None
    for name in list_dirs(spark, path):
        if name.startswith("version="):
            n = int(name.split("=", 1)[1])
            if path_exists(spark, f"{path}/{name}/_SUCCESS") and (best is None or n > best):
                best = n
    return best


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    v = current_version(spark, path)
    return None if v is None else spark.read.parquet(f"{path}/version={v}")


def upsert(batch: DataFrame, path: str, key: Sequence[str]) -> int:
    """Merge ``batch`` into the versioned table at ``path`` on ``key``: incoming rows replace stored
    rows of the same key, new keys are inserted, nothing is deleted. The merged table is written
    as a new version folder and becomes current only once committed, so readers never see a
    half-written merge and merging the same batch twice changes nothing. Returns the new version.

    Rows are combined by key with a partial aggregate (newest source wins), so a key repeated many
    times is reduced map-side.
    """
    spark = batch.sparkSession
    cols = batch.columns
    incoming = batch.select(*cols, F.lit(1).alias("_src"))
    stored = read_versioned(spark, path)
    rows = incoming if stored is None else stored.select(*cols, F.lit(0).alias("_src")).unionByName(incoming)
    others = [c for c in cols if c not in key]
    merged = rows.groupBy(*key).agg(F.max_by(F.struct(*others), "_src").alias("_row")).select(*key, "_row.*")
    # above every folder, also those that a merge which broke off left without a commit
    v = max([0, *[int(n.split("=", 1)[1]) for n in list_dirs(spark, path) if n.startswith("version=")]]) + 1
    merged.select(*cols).write.mode("errorifexists").parquet(f"{path}/version={v}")
    return v
