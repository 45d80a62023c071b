import datetime as dt
import random

from pyspark.sql import functions as F

from fleetwatch.operators.prefix import prefix_sum
from fleetwatch.operators.ranking import pareto
from fleetwatch.operators.sequence import neighbour_times
from fleetwatch.operators.snapshots import snapshot_delta

T0 = dt.datetime(2026, 11, 1)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_snapshot_delta_new_reset_and_vanished_keys(spark):
    rows = [("s", ts(0), "A", 10), ("s", ts(0), "C", 50), ("s", ts(0), "D", 1),
            ("s", ts(5), "A", 25), ("s", ts(5), "B", 7), ("s", ts(5), "C", 4),
            ("s", ts(5), "A", 25)]  # a snapshot row loaded twice
    df = spark.createDataFrame(rows, "server_name string, collected_at timestamp_ntz, k string, c long")
    got = {r["k"]: (r["c_delta"], r["is_new"], r["was_reset"])
           for r in snapshot_delta(df, ["c"], ["k"]).collect()}
    assert got == {"A": (15, False, False), "B": (7, True, False), "C": (4, False, True)}


def test_snapshot_delta_pairs_with_the_servers_previous_sample(spark):
    rows = [("s", ts(0), "A", 1), ("s", ts(5), "B", 2), ("s", ts(9), "A", 5), ("t", ts(1), "A", 3)]
    df = spark.createDataFrame(rows, "server_name string, collected_at timestamp_ntz, k string, c long")
    got = sorted((r["interval_start"], r["interval_end"], r["k"], r["c_delta"], r["is_new"])
                 for r in snapshot_delta(df, ["c"], ["k"]).collect())
    assert got == [(ts(0), ts(5), "B", 2, True), (ts(5), ts(9), "A", 5, True)]


def test_neighbour_times_strict_successor_with_ties(spark):
    rows = [("k", ts(1)), ("k", ts(1)), ("k", ts(5)), ("j", ts(2))]
    df = spark.createDataFrame(rows, "key string, t timestamp_ntz")
    got = sorted((r["key"], r["t"], r["n"]) for r in neighbour_times(df, ["key"], "t", "next", "n").collect())
    assert got == [("j", ts(2), None), ("k", ts(1), ts(5)), ("k", ts(5), None)]


def test_neighbour_times_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), ts(rnd.randrange(0, 60 * 24 * 9))) for _ in range(400)]
    df = spark.createDataFrame(rows, "key string, t timestamp_ntz")
    for direction in ("next", "previous"):
        got = {(r["key"], r["t"]): r["n"] for r in neighbour_times(df, ["key"], "t", direction, "n").collect()}
        for (k, t), n in got.items():
            same = sorted({x for kk, x in rows if kk == k})
            cand = [x for x in same if x > t] if direction == "next" else [x for x in same if x < t]
            want = (min(cand) if direction == "next" else max(cand)) if cand else None
            assert n == want


def test_pareto_keeps_rows_until_prior_share_reaches_threshold(spark):
    df = spark.createDataFrame([("s", "a", 60), ("s", "b", 30), ("s", "c", 5), ("s", "d", 5)],
                               "g string, k string, v long")
    kept = pareto(df, ["g"], "v", [F.col("v").desc(), F.col("k")], 95).collect()
    assert sorted(r["k"] for r in kept) == ["a", "b", "c"]


def test_prefix_sum_matches_running_total(spark):
    rnd = random.Random(3)
    vals = [(i, rnd.randrange(0, 100)) for i in rnd.sample(range(10000), 500)]
    df = spark.createDataFrame(vals, "o long, v long")
    got = {r["o"]: r["cum"] for r in prefix_sum(df, "o", "v", "cum", partitions=7).collect()}
    running, want = 0, {}
    for o, v in sorted(vals):
        running += v
        want[o] = running
    assert got == want


def brute_histogram(values, steps):
    vals = sorted(v for v in values if v is not None)
    n = len(vals)
    keys = sorted({vals[-(-k * n // steps) - 1] for k in range(1, steps + 1)})
    out, prev = [], None
    for i, key in enumerate(keys, 1):
        between = [v for v in vals if v < key and (prev is None or v > prev)]
        eq = sum(1 for v in vals if v == key)
        d = len(set(between))
        out.append((i, key, eq, len(between), d, len(between) / d if d else 1.0))
        prev = key
    return out


def test_column_histogram_matches_brute_force_with_nulls_and_repeats(spark):
    from fleetwatch.reports.quality import column_histogram, histogram_range_rows

    rnd = random.Random(11)
    values = [float(rnd.randrange(0, 300)) for _ in range(2000)] + [None] * 50 + [7.0] * 300
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for steps in (10, 200):
        got = sorted((r["step_number"], r["range_high_key"], r["eq_rows"], r["range_rows"], r["distinct_range_rows"],
                      r["avg_range_rows"]) for r in column_histogram(df, "x", steps).collect())
        assert got == brute_histogram(values, steps)
        assert sum(g[2] + g[3] for g in got) == 2300
    r = histogram_range_rows(df, "x", 10, 20, 10).first()
    assert r["actual_rows"] == sum(1 for v in values if v is not None and 10 <= v <= 20)
