"""Ingest and upsert jobs: reruns leave the same table, invalid rows go to quarantine."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from fleetwatch.sources.ingest import ingest_query_stats, ingest_wait_snapshots

T = dt.datetime(2026, 11, 1, 10)


def write_waits(path, rows):
    cols = ["server_name", "collected_at", "wait_type", "waiting_tasks_count", "wait_time_ms", "max_wait_time_ms",
            "signal_wait_time_ms"]
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(cols)},
                     schema=pa.schema([("server_name", pa.string()), ("collected_at", pa.timestamp("us")),
                                       ("wait_type", pa.string()), ("waiting_tasks_count", pa.int64()),
                                       ("wait_time_ms", pa.int64()), ("max_wait_time_ms", pa.int64()),
                                       ("signal_wait_time_ms", pa.int64())]))
    pq.write_table(table, path)


def test_ingest_waits_rerun_dedupe_and_quarantine(spark, scratch):
    src = os.path.join(scratch, "waits.parquet")
    rows = [("s", T, "A", 1, 2, 3, 1), ("s", T, "A", 1, 2, 3, 1),            # loaded twice
            ("s", T, "B", -1, 2, 3, 1), ("s", T, None, 1, 2, 3, 1),          # negative counter, null type
            ("s", T + dt.timedelta(days=1), "A", 5, 6, 7, 1)]
    write_waits(src, rows)
    out = os.path.join(scratch, "history")
    first = sorted(tuple(r) for r in ingest_wait_snapshots(spark, src, out).collect())
    again = sorted(tuple(r) for r in ingest_wait_snapshots(spark, src, out).collect())
    assert first == again and len(first) == 2
    reasons = sorted(r["reason"] for r in spark.read.parquet(out + "_quarantine").collect())
    assert reasons == ["negative waiting_tasks_count", "null wait_type"]
    # the same rows exported again in another file are not stored twice
    src2 = os.path.join(scratch, "waits2.parquet")
    write_waits(src2, rows[:1] + [("s", T, "C", 1, 1, 1, 0)])
    assert len(ingest_wait_snapshots(spark, src2, out).collect()) == 3


def test_ingest_query_stats_cuts_statements(spark, sf001, scratch):
    out = ingest_query_stats(spark, os.path.join(sf001, "query_stat_snapshots.parquet"), os.path.join(scratch, "qs"))
    src = pq.read_table(os.path.join(sf001, "query_stat_snapshots.parquet")).to_pylist()

    def cut(text, s, e):
        if text is None:
            return None
        b = text.encode("utf-16-le")
        return b[(s // 2) * 2:] .decode("utf-16-le") if e == -1 else b[(s // 2) * 2:(e // 2 + 1) * 2].decode("utf-16-le")
    want = sorted((r["server_name"], r["collected_at"], r["plan_handle"], r["statement_start_offset"],
                   cut(r["batch_text"], r["statement_start_offset"], r["statement_end_offset"]))
                  for r in src if r["batch_text"] is None
                  or r["statement_start_offset"] // 2 < len(r["batch_text"].encode("utf-16-le")) // 2)
    got = sorted((r["server_name"], r["collected_at"], r["plan_handle"], r["statement_start_offset"], r["statement_text"])
                 for r in out.collect())
    assert got == want


def backup(set_id, family, typ="D", finish=None):
    finish = finish or T
    return (set_id, set_id, "s", "db", typ, T - dt.timedelta(minutes=5), finish, None, 10, 5, False, False, True,
            None, None, "u", "FULL", 2, family, f"/b/{set_id}_{family}")
