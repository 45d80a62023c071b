"""Elements of list columns as rows, and lookups of what was valid at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def elements(df: DataFrame, column: str, keys: Sequence[str] = ("server_name", "report_time")) -> DataFrame:
    """One row per distinct element of the list ``column``, with the ``keys`` of the row that holds it.
    An element listed twice, or in a row that was loaded twice, counts once."""
    return df.select(*keys, F.explode(column).alias("_e")).select(*keys, "_e.*").distinct()


def newest_elements(df: DataFrame, column: str, time: str = "report_time") -> DataFrame:
    """The elements of each server's newest row that lists any: the current state of files, logins,
    grants and whatever else is reported without a time."""
    filled = df.where(F.size(column) > 0)
    last = filled.groupBy("server_name").agg(F.max(time).alias(time))
    return elements(filled.join(last, ["server_name", time], "left_semi"), column, ("server_name", time))


def valid_at(df: DataFrame, history: DataFrame, keys: Sequence[str], at: str, time: str,
             columns: Sequence[str]) -> DataFrame:
    """Attach ``columns`` of the ``history`` row that was valid for ``keys`` at each row's time ``at``: the
    newest one taken at ``time`` <= ``at``, or the first one if all were taken later. Rows whose keys have
    no history get NULLs.

    A key's sample times travel as one short array, so rows are never paired with every version, and a
    key with most of the rows is split like any skewed join. Of several versions taken at the same time
    the largest counts.
    """
    versions = history.groupBy(*keys, time).agg(F.max(F.struct(*columns)).alias("_row"))
    times = versions.groupBy(*keys).agg(F.sort_array(F.collect_list(time)).alias("_times"))
    before = F.size(F.filter("_times", lambda t: t <= F.col(at)))
    chosen = df.join(times, list(keys), "left").withColumn("_valid", F.get("_times", F.greatest(before - 1, F.lit(0)))).drop("_times")
    found = versions.select(*keys, F.col(time).alias("_valid"), "_row")
    return chosen.join(found, [*keys, "_valid"], "left").select(*df.columns, *[F.col("_row")[c].alias(c) for c in columns])
