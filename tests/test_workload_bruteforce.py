"""Workload reports that cut statements out of batches, checked against plain Python over the
full sf0.01 and odd tables; plan-file export and blob loading checked by round trip."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from fleetwatch.reports import workload
from fleetwatch.sources.files import export_plan_files, read_blobs
from fleetwatch.sources.tables import read_table


def cut(text, s, e):
    if text is None:
        return None
    b = text.encode("utf-16-le")
    return (b[(s // 2) * 2:] if e == -1 else b[(s // 2) * 2:(e // 2 + 1) * 2]).decode("utf-16-le")


def latest(rows, key):
    newest = {}
    for r in rows:
        newest[r["server_name"]] = max(newest.get(r["server_name"], r["collected_at"]), r["collected_at"])
    out = {}
    for r in rows:
        if r["collected_at"] == newest[r["server_name"]]:
            out[tuple(r[k] for k in key)] = r
    return list(out.values())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    stats = pq.read_table(os.path.join(folder, "query_stat_snapshots.parquet")).to_pylist()
    plans = pq.read_table(os.path.join(folder, "plan_cache.parquet")).to_pylist()
    return folder, stats, plans


STAT_KEY = ["server_name", "plan_handle", "statement_start_offset", "statement_end_offset"]


def test_query_resource_share(spark, tables):
    folder, stats, _ = tables
    s = latest(stats, STAT_KEY)
    want = {}
    for server in {r["server_name"] for r in s}:
        rows = [r for r in s if r["server_name"] == server]
        tot = sum(r["total_worker_time"] for r in rows) or 1
        top = sorted(rows, key=lambda r: (-r["total_worker_time"], r["plan_handle"], r["statement_start_offset"],
                                          r["statement_end_offset"]))[:20]
        for i, r in enumerate(top, 1):
            pct = (Decimal(r["total_worker_time"] * 100) / Decimal(tot)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            want[(server, r["plan_handle"], r["statement_start_offset"], r["statement_end_offset"])] = (
                i, cut(r["batch_text"], r["statement_start_offset"], r["statement_end_offset"]), pct)
    got = {(r["server_name"], r["plan_handle"], r["statement_start_offset"], r["statement_end_offset"]):
           (r["query_rank"], r["statement_text"], r["pct_total_worker_time"])
           for r in workload.query_resource_share(read_table(spark, folder, "query_stat_snapshots")).collect()}
    assert got == want


def test_procedure_statements(spark, tables):
    folder, stats, plans = tables
    procs = {(r["server_name"], r["plan_handle"]) for r in latest(plans, ["server_name", "plan_handle"])
             if r["objtype"] == "Proc"}
    s = [r for r in latest(stats, STAT_KEY) if (r["server_name"], r["plan_handle"]) in procs]
    want = {}
    for key in {(r["server_name"], r["plan_handle"]) for r in s}:
        rows = sorted((r for r in s if (r["server_name"], r["plan_handle"]) == key),
                      key=lambda r: (r["statement_start_offset"], r["statement_end_offset"]))
        for i, r in enumerate(rows, 1):
            want[(*key, r["statement_start_offset"], r["statement_end_offset"])] = (
                i, cut(r["batch_text"], r["statement_start_offset"], r["statement_end_offset"]))
    got = {(r["server_name"], r["plan_handle"], r["statement_start_offset"], r["statement_end_offset"]):
           (r["statement_order"], r["statement_text"])
           for r in workload.procedure_statements(read_table(spark, folder, "query_stat_snapshots"),
                                                  read_table(spark, folder, "plan_cache")).collect()}
    assert got == want


def test_fingerprint_rollup_examples_and_totals(spark, tables):
    folder, stats, plans = tables
    p = {(r["server_name"], r["plan_handle"]): r for r in latest(plans, ["server_name", "plan_handle"])}
    groups = {}
    for r in latest(stats, STAT_KEY):
        pr = p.get((r["server_name"], r["plan_handle"]))
        if pr is None or r["batch_text"] is None:
            continue
        k = (r["server_name"], pr["objtype"], r["query_hash"], r["query_plan_hash"])
        g = groups.setdefault(k, {"n": 0, "w": 0, "ex": [], "h": []})
        g["n"] += r["execution_count"]
        g["w"] += r["total_worker_time"]
        g["ex"].append(cut(r["batch_text"], r["statement_start_offset"], r["statement_end_offset"]).encode("utf-8"))
        g["h"].append(r["plan_handle"])
    want = {k: (g["n"], g["w"], min(g["ex"]).decode("utf-8"), min(g["h"])) for k, g in groups.items()}
    got = {(r["server_name"], r["objtype"], r["query_hash"], r["query_plan_hash"]):
           (r["execution_total"], r["total_worker_time"], r["example_statement"], r["example_plan_handle"])
           for r in workload.fingerprint_rollup(read_table(spark, folder, "query_stat_snapshots"),
                                                read_table(spark, folder, "plan_cache")).collect()}
    assert got == want


def test_plan_files_round_trip(spark, sf001, scratch):
    folder = os.path.join(scratch, "plans")
    manifest = export_plan_files(read_table(spark, sf001, "plan_cache"), folder).collect()
    rows = pq.read_table(os.path.join(sf001, "plan_cache.parquet")).to_pylist()
    newest = {}
    for r in rows:
        k = (r["server_name"], r["plan_handle"])
        if k not in newest or r["collected_at"] > newest[k]["collected_at"]:
            newest[k] = r
    want = {k for k, r in newest.items() if r["query_plan"] is not None}
    assert {(m["server_name"], m["plan_handle"]) for m in manifest} == want
    for m in manifest:
        with open(os.path.join(folder, m["file_name"]), encoding="utf-8") as fh:
            content = fh.read()
        assert content == newest[(m["server_name"], m["plan_handle"])]["query_plan"]
        assert len(content.encode("utf-8")) == m["bytes"]
    blobs = {r["file_name"]: bytes(r["content"]) for r in read_blobs(spark, folder).collect()}
    assert {m["file_name"] for m in manifest} == set(blobs)


def test_statement_regressions_hand_case(spark):
    import datetime as dt

    from fleetwatch.schemas import QUERY_STAT_SNAPSHOTS

    t0 = dt.datetime(2026, 11, 1)
    created = t0 - dt.timedelta(days=1)

    def snap(hours, handle, execs, elapsed):
        return ("s", t0 + dt.timedelta(hours=hours), "0xS", handle, "0xQ", "0xP", 5, None, 0, -1, created, t0,
                execs, 1, 0, elapsed, 0, 0, 0, 0, 0, 0, "SELECT 1")
    rows = [snap(0, "0xA", 100, 1000), snap(1, "0xA", 200, 2000), snap(2, "0xA", 300, 5000),   # 10 -> 30 us
            snap(0, "0xB", 100, 1000), snap(1, "0xB", 200, 2000), snap(2, "0xB", 300, 3000)]   # steady
    got = workload.statement_regressions(spark.createDataFrame(rows, QUERY_STAT_SNAPSHOTS)).collect()
    assert [(r["plan_handle"], r["recent_avg_elapsed_us"], r["earlier_avg_elapsed_us"]) for r in got] == [("0xA", 30.0, 10.0)]


def test_write_blobs_sanitizes_and_rejects_clashing_names(spark, scratch):
    from fleetwatch.sources.files import write_blobs

    df = spark.createDataFrame([("a b.txt", "x"), ("c/d.txt", "yy")], "name string, body string")
    m = {r["name"]: r["bytes"] for r in write_blobs(df, "name", "body", os.path.join(scratch, "out")).collect()}
    assert m == {"a_b.txt": 1, "c_d.txt": 2}
    assert open(os.path.join(scratch, "out", "c_d.txt")).read() == "yy"
    clash = spark.createDataFrame([("a b", "x"), ("a_b", "y")], "name string, body string")
    with pytest.raises(ValueError):
        write_blobs(clash, "name", "body", os.path.join(scratch, "out2"))


def test_query_waits_are_those_of_each_query(spark):
    kind = "array<struct<wait_category: string, total_query_wait_time_ms: long>>"
    rows = [("a", 1, 1, 1, [("Lock", 5), ("Buffer IO", 1)]), ("a", 1, 1, 1, [("Lock", 10)]), ("a", 1, 2, 2, [("Network IO", 40)]),
            ("a", 1, 3, 3, [])]
    runtime = spark.createDataFrame(
        rows, f"server_name string, database_id int, query_id long, plan_id long, query_store_waits {kind}")
    found = {tuple(r)[2:] for r in workload.query_waits(runtime).collect()}
    assert found == {(1, 1, 2, 16, "Lock", 15), (1, 1, 2, 16, "Buffer IO", 1), (2, 2, 1, 40, "Network IO", 40)}
