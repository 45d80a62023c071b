"""Properties of the counter and ranking operators over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetwatch.operators.ranking import pareto
from fleetwatch.operators.snapshots import snapshot_delta

T0 = dt.datetime(2026, 11, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

increments = st.lists(st.lists(st.integers(0, 50), min_size=1, max_size=3), min_size=2, max_size=6)


@SETTINGS
@given(steps=increments, shuffle_seed=st.integers(0, 1000))
def test_deltas_sum_to_last_minus_first_without_resets(spark, steps, shuffle_seed):
    import random

    rows = []
    for item in range(3):
        total = 0
        for i, inc in enumerate(steps):
            total += inc[item % len(inc)]
            rows.append(("s", T0 + dt.timedelta(hours=i), f"k{item}", total))
    random.Random(shuffle_seed).shuffle(rows)
    df = spark.createDataFrame(rows, "server_name string, collected_at timestamp_ntz, k string, c long").repartition(3)
    d = snapshot_delta(df, ["c"], ["k"]).groupBy("k").agg(F.sum("c_delta").alias("s"), F.max("was_reset").alias("r"))
    firsts = {k: c for _, t, k, c in rows if t == T0}
    lasts = {k: c for _, t, k, c in rows if t == T0 + dt.timedelta(hours=len(steps) - 1)}
    for r in d.collect():
        assert not r["r"]
        assert r["s"] == lasts[r["k"]] - firsts[r["k"]]


@SETTINGS
@given(values=st.lists(st.integers(0, 1000), min_size=1, max_size=12), threshold=st.integers(1, 100))
def test_pareto_is_the_shortest_prefix_reaching_the_threshold(spark, values, threshold):
    df = spark.createDataFrame([("g", f"w{i:02d}", v) for i, v in enumerate(values)], "g string, k string, v long")
    kept = pareto(df, ["g"], "v", [F.col("v").desc(), F.col("k")], threshold).collect()
    ordered = sorted(((v, f"w{i:02d}") for i, v in enumerate(values)), key=lambda x: (-x[0], x[1]))
    total = sum(values)
    want, prior = [], 0
    for v, k in ordered:
        if 100 * prior < threshold * total:
            want.append(k)
        prior += v
    assert sorted(r["k"] for r in kept) == sorted(want)
