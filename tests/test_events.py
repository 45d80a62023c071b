import datetime as dt
import xml.etree.ElementTree as ET

from fleetwatch.operators.events import shred_events
from fleetwatch.schemas import XE_EVENTS

UTC = dt.timezone.utc
T = dt.datetime(2026, 11, 5, 12, 0, tzinfo=UTC)


def event(name, data=(), actions=()):
    d = "".join(f'<data name="{k}"><value>{v}</value></data>' for k, v in data)
    a = "".join(f'<action name="{k}" package="sqlserver"><value>{v}</value></action>' for k, v in actions)
    return f'<event name="{name}" package="sqlserver" timestamp="x">{d}{a}</event>'


def rows(*docs, name="sql_statement_completed", server="s1"):
    return [(server, "f.xel", i, name, T + dt.timedelta(seconds=i), d) for i, d in enumerate(docs)]


def test_fields_entities_hashes_and_malformed_rows(spark):
    # made-up event documents for the test
    good = event("sql_statement_completed",
                 [("duration", "123"), ("statement", "SELECT a &lt; b, N'Zoë' 😀"), ("cpu_time", "x1")],
                 [("database_name", "Sales"), ("query_hash", "-1")])
    truncated = good[:60]
    df = spark.createDataFrame(rows(good, truncated, good), XE_EVENTS)
    out = shred_events(df).collect()
    ok = [r for r in out if not r["malformed"]]
    bad = [r for r in out if r["malformed"]]
    assert len(ok) == 2 and len(bad) == 1  # rows differ in file_offset, so both good ones stay
    r = ok[0]
    assert r["duration"] == 123 and r["cpu_time"] is None and r["logical_reads"] is None
    assert r["statement"] == "SELECT a < b, N'Zoë' 😀"
    assert r["database_name"] == "Sales" and r["query_hash"] == "FFFFFFFFFFFFFFFF"


def test_repeated_exports_count_once(spark):
    doc = event("sql_statement_completed", [("duration", "5")], [("query_hash", "7")])
    one = rows(doc)
    df = spark.createDataFrame(one + one, XE_EVENTS)
    assert shred_events(df).count() == 1


def blocked(loop, victim, blocker):
    return (f'<event name="blocked_process_report"><data name="blocked_process"><value>'
            f'<blocked-process-report monitorLoop="{loop}"><blocked-process><process spid="{victim}"/>'
            f'</blocked-process><blocking-process><process spid="{blocker}"/></blocking-process>'
            f'</blocked-process-report></value></data></event>')


def test_event_files_are_read_and_typed(spark, scratch):
    import os

    from fleetwatch.sources.tables import read_event_files

    # made-up event export for the test: a ring-buffer document holding two events
    doc = ("<RingBufferTarget>"
           + event("sql_statement_completed", [("duration", "42"), ("statement", "SELECT 1 &amp; 2")],
                   [("query_hash", "255")]).replace('timestamp="x"', 'timestamp="2026-11-05T12:00:00.123Z"')
           + event("error_reported", [("severity", "16"), ("message", "Zoë failed")])
           .replace('timestamp="x"', 'timestamp="2026-11-05T12:01:00Z"')
           + "</RingBufferTarget>")
    path = os.path.join(scratch, "capture_0.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(doc)
    got = {r["event_name"]: r for r in read_event_files(spark, scratch, "s1").collect()}
    s = got["sql_statement_completed"]
    assert (s["duration"], s["statement"], s["query_hash"]) == (42, "SELECT 1 & 2", "00000000000000FF")
    assert s["event_time"] == dt.datetime(2026, 11, 5, 12, 0, 0, 123000)
    assert got["error_reported"]["severity"] == 16 and got["error_reported"]["message"] == "Zoë failed"


def test_append_snapshot_rerun_replaces_its_sample(spark, scratch):
    import os

    from fleetwatch.sources.ingest import append_snapshot

    out = os.path.join(scratch, "waits")
    df = spark.createDataFrame([("s", "A", 1), ("s", "B", 2)], "server_name string, wait_type string, n long")
    append_snapshot(df, out, ["server_name", "wait_type"], "2026-11-01 10:00:00")
    append_snapshot(df, out, ["server_name", "wait_type"], "2026-11-01 10:00:00")
    append_snapshot(df, out, ["server_name", "wait_type"], "2026-11-02 10:00:00")
    assert spark.read.parquet(out).count() == 4
