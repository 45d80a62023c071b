"""Distributed running sums in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_number(value: Column, cuts: list, first: int = 0) -> Column:
    """How many of the sorted ``cuts`` lie below ``value``, by halving."""
    if not cuts:
        return F.lit(first)
    mid = len(cuts) // 2
    return F.when(value > cuts[mid], _range_number(value, cuts[mid + 1:], first + mid + 1)).otherwise(
        _range_number(value, cuts[:mid], first))


def prefix_sum(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None,
               total: str | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows with ``order`` <= this row's (inclusive),
    ``order`` being unique.

    ``order`` is a number, date or time. Two passes instead of one unpartitioned window: rows are
    cut into ranges of ``order``, each range computes a local running sum, and one total per range
    gives each range its offset. The ranges' bounds are found once and are then part of the plan, so
    both passes and every repeated task cut alike. No single task sees more than one range.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    cuts = df.agg(F.percentile_approx(order, [k / n for k in range(1, n)] or [1.0], 10000)).first()[0] or []
    ranged = df.withColumn("_part", _range_number(F.col(order), sorted(set(cuts))))
    local = ranged.withColumn(
        "_local", F.sum(value).over(Window.partitionBy("_part").orderBy(order)
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_ptotal"))
    # one row per range partition, so this small window sees only the partition totals
    offsets = totals.select("_part", F.coalesce(
        F.sum("_ptotal").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"), F.sum("_ptotal").over(Window.partitionBy()).alias("_grand"))
    out_df = local.join(offsets, "_part").withColumn(out, F.col("_local") + F.col("_offset"))
    if total:
        out_df = out_df.withColumn(total, F.col("_grand"))
    return out_df.drop("_part", "_local", "_offset", "_grand")
