"""Operators over snapshots of cumulative counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.time import ntz


def latest_snapshot(df: DataFrame, keys: Sequence[str] = ("server_name",), ts: str = "collected_at",
                    as_of=None) -> DataFrame:
    """Rows of each key's newest sample time (at or before ``as_of`` when given).

    The newest time per key is a partial aggregate (one row per key), joined back with a
    semi join on (key, time): adaptive execution broadcasts it when its measured size is small
    and otherwise shuffles on (key, time), which spreads one hot server over its samples.
    De-duplicate after this filter, not before, so only the newest samples are shuffled; the
    (key, time) partitioning of the semi join already clusters them for the de-duplication.
    """
    if as_of is not None:
        df = df.where(F.col(ts) <= ntz(as_of))
    newest = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(newest, [*keys, ts], "left_semi")


def snapshot_pairs(df: DataFrame, keys: Sequence[str] = ("server_name",), ts: str = "collected_at",
                   start: str = "interval_start", end: str = "interval_end") -> DataFrame:
    """Each distinct sample time with the previous distinct sample time of the same key.

    Works on distinct sample times only (one row per sample, not per counter), so the window
    per server stays small however many counters a sample holds. The first sample has no row.
    """
    times = df.select(*keys, F.col(ts).alias(end)).distinct()
    w = Window.partitionBy(*keys).orderBy(end)
    return times.withColumn(start, F.lag(end).over(w)).where(F.col(start).isNotNull())


def snapshot_delta(df: DataFrame, counters: Sequence[str], item_keys: Sequence[str],
                   keys: Sequence[str] = ("server_name",), ts: str = "collected_at",
                   new_items: str = "full", carry: Sequence[str] = ()) -> DataFrame:
    """Current minus previous sample of cumulative counters.

    Each sample is paired with the previous distinct sample time of its key (server). Items absent
    from the previous sample are ``is_new`` and count in full (``new_items='full'``) or are
    dropped (``'drop'``); items that vanished give no row. If any counter fell, the counters
    restarted: ``was_reset`` is true and the current values are used.
    Output: keys, interval_start, interval_end, item keys, carried columns, ``<counter>_delta``,
    ``is_new``, ``was_reset``.
    """
    # one shuffle by item serves the de-duplication and the window; sample times come from the raw rows
    pairs = snapshot_pairs(df, keys, ts)
    uniq = df.repartition(*keys, *item_keys).dropDuplicates([*keys, ts, *item_keys])
    w = Window.partitionBy(*keys, *item_keys).orderBy(ts)
    own = uniq.select(*keys, F.col(ts).alias("interval_end"), *item_keys, *carry, *counters,
                      F.lag(ts).over(w).alias("_before"), *[F.lag(c).over(w).alias(f"_prev_{c}") for c in counters])
    j = own.join(pairs, [*keys, "interval_end"])
    is_new = ~F.col("_before").eqNullSafe(F.col("interval_start"))
    if new_items != "full":
        j = j.where(~is_new)
    fell = F.lit(False)
    for c in counters:
        fell = fell | (F.col(c) < F.col(f"_prev_{c}"))
    was_reset = ~is_new & fell
    out = [*keys, "interval_start", "interval_end", *item_keys, *carry]
    deltas = [F.when(is_new | was_reset, F.col(c)).otherwise(F.col(c) - F.col(f"_prev_{c}")).alias(f"{c}_delta")
              for c in counters]
    return j.select(*out, *deltas, is_new.alias("is_new"), was_reset.alias("was_reset"))


def per_item_delta(df: DataFrame, counters: Sequence[str], item_keys: Sequence[str],
                   ts: str = "collected_at", reset_on_change: Sequence[str] = (),
                   carry: Sequence[str] = ()) -> DataFrame:
    """Current minus previous sample of the same item (its own previous sample time).

    Used where an item's history is its own (an index, a cached statement). A counter that fell,
    or a change in any ``reset_on_change`` column (such as a plan's creation time), marks a
    restart: ``was_reset`` is true and the current values are used. The first sample gives no row.
    The window is keyed by the item, so one server's many items spread over many tasks.
    """
    # one shuffle by item serves both the de-duplication and the window
    uniq = df.repartition(*item_keys).dropDuplicates([*item_keys, ts])
    w = Window.partitionBy(*item_keys).orderBy(ts)
    watched = [*counters, *reset_on_change]
    lagged = uniq.select(
        *item_keys, *carry, F.lag(ts).over(w).alias("interval_start"), F.col(ts).alias("interval_end"),
        *watched, *[F.lag(c).over(w).alias(f"_prev_{c}") for c in watched],
    ).where(F.col("interval_start").isNotNull())
    reset = F.lit(False)
    for c in counters:
        reset = reset | (F.col(c) < F.col(f"_prev_{c}"))
    for c in reset_on_change:
        reset = reset | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    deltas = [F.when(reset, F.col(c)).otherwise(F.col(c) - F.col(f"_prev_{c}")).alias(f"{c}_delta")
              for c in counters]
    return lagged.select(*item_keys, *carry, "interval_start", "interval_end", *deltas,
                         reset.alias("was_reset"))
