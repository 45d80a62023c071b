"""Successor and predecessor in time within a key, safe for keys that hold a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.time import units_since_epoch


def neighbour_times(df: DataFrame, keys: Sequence[str], ts: str, direction: str = "next",
                    out: str | None = None, bucket_days: int = 1) -> DataFrame:
    """Each distinct time of a key with the strictly later (``next``) or earlier (``previous``)
    distinct time of the same key; NULL at the end.

    Times are split into buckets of ``bucket_days`` days: the neighbour is found inside a
    (key, bucket) window, and the first or last row of a bucket takes the nearest time of the
    nearest non-empty bucket from a per-bucket aggregate. A key holding a third of all rows is
    therefore spread over many tasks instead of one sorted window.
    """
    out = out or f"{direction}_{ts}"
    d = df.select(*keys, ts).where(F.col(ts).isNotNull())
    d = d.withColumn("_bucket", F.floor(units_since_epoch("DAY", ts) / bucket_days))
    # one shuffle by (key, bucket) serves the distinct, the window and the per-bucket aggregate
    d = d.repartition(*keys, "_bucket").distinct()
    forward = direction == "next"
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    d = d.withColumn("_in", F.lead(ts).over(w_in) if forward else F.lag(ts).over(w_in))
    edge = F.min(ts) if forward else F.max(ts)
    buckets = d.groupBy(*keys, "_bucket").agg(edge.alias("_edge"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = buckets.select(*keys, "_bucket",
                             (F.lead("_edge").over(w_b) if forward else F.lag("_edge").over(w_b)).alias("_across"))
    d = d.join(buckets, [*keys, "_bucket"], "left")
    return d.select(*keys, ts, F.coalesce("_in", "_across").alias(out))
