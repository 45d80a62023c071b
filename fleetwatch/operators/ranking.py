"""Ranking operators: Pareto cut, per-group top-k, newest row per key, share of total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order`` (which must end in a unique key).

    ``row_number() <= k`` lets Spark apply a partial per-group limit before the shuffle, so a
    hot group sends at most ``k`` rows per task across the network.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    rn = rank_col or "_rn"
    ranked = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    return ranked if rank_col else ranked.drop(rn)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1, ties: bool = False) -> DataFrame:
    """The newest row (or the ``n``-th newest with ``n``) of each key; ``order`` is newest first. With ``ties``
    all rows that share that place in ``order`` stay."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", (F.rank() if ties else F.row_number()).over(w)).where(F.col("_rn") == n).drop("_rn")


def share_of_total(value: str, by: Sequence[str]) -> Column:
    """Partition total of ``value`` as a window expression (for percentages)."""
    return F.sum(value).over(Window.partitionBy(*by))


def pareto(df: DataFrame, by: Sequence[str], value: str, order: Sequence[Column],
           threshold: int = 95, rank_col: str = "rank") -> DataFrame:
    """Keep a row while the summed share of the rows ranked before it is under ``threshold``
    percent of the group total. The comparison is exact integer arithmetic:
    ``100 * prior < threshold * total``.
    """
    w_all = Window.partitionBy(*by)
    w_ord = Window.partitionBy(*by).orderBy(*order)
    w_prior = w_ord.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (df.withColumn("_total", F.sum(value).over(w_all))
              .withColumn(rank_col, F.row_number().over(w_ord))
              .withColumn("_prior", F.coalesce(F.sum(value).over(w_prior), F.lit(0))))
    kept = ranked.where(F.col("_prior").cast("decimal(38,0)") * 100
                        < F.col("_total").cast("decimal(38,0)") * threshold)
    return kept.drop("_prior")
