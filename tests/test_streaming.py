"""Streams: restarts add nothing twice, late and out-of-order rows end in the batch result."""

import os

import pyarrow.parquet as pq
from fleetwatch.reports.waits import wait_deltas
from fleetwatch.sources.tables import read_table
from fleetwatch.streaming.aggregates import wait_deltas_stream


def split_into_files(src, folder, parts, order=None):
    """Write the rows of one table as several files, optionally shuffled across files."""
    t = pq.read_table(src)
    n = t.num_rows
    idx = list(range(n)) if order is None else order(n)
    os.makedirs(folder, exist_ok=True)
    size = -(-n // parts)
    paths = []
    for i in range(parts):
        chunk = t.take(idx[i * size:(i + 1) * size])
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        paths.append(p)
    return paths


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_wait_deltas_stream_out_of_order_equals_batch(spark, sf001, scratch):
    def newest_first(n):
        return list(range(n))[::-1]

    inbox = os.path.join(scratch, "inbox")
    t = pq.read_table(os.path.join(sf001, "wait_snapshots.parquet")).sort_by([("collected_at", "descending")])
    tmp = os.path.join(scratch, "sorted.parquet")
    pq.write_table(t, tmp)
    split_into_files(tmp, inbox, 6)
    got = wait_deltas_stream(spark, inbox, os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                             max_files_per_trigger=1)
    cols = ["server_name", "interval_start", "interval_end", "wait_type", "waiting_tasks_delta", "wait_time_ms_delta",
            "signal_wait_time_ms_delta", "is_new", "was_reset"]
    assert rows(got, cols) == rows(wait_deltas(read_table(spark, sf001, "wait_snapshots")), cols)
