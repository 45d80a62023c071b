import datetime as dt

DAY = dt.datetime(2026, 11, 30)


def backup(server, set_id, db, finish, typ="L", family=1, device=2, start=None):
    start = start or finish - dt.timedelta(seconds=30)
    return (set_id, set_id, server, db, typ, start, finish, None, 1000, 500, False, False, True, None, None,
            "u", "FULL", device, family, f"/b/{set_id}_{family}")


def test_compression_advice_rules(spark):
    from fleetwatch.reports.indexes import compression_advice
    from fleetwatch.schemas import INDEX_SNAPSHOTS

    def idx(i, updates):
        return ("s", DAY, 5, i, "dbo", f"T{i}", 1, f"ix{i}", "CLUSTERED", True, ["a"], [], "NONE", 1000, 1000, 1000,
                1000, 1, 1, 1, 1, 100 - updates, 0, 0, updates, 0, None, 0)
    # (updates %, row saving, page saving) as in the classic rules: (0,10,12) Page, (20,10,40) Row,
    # (5,10,19) Row, (5,10,20) Page; then an index that would grow, and missing estimates
    cases = [(0, 10, 12), (20, 10, 40), (5, 10, 19), (5, 10, 20), (5, -3, 0), (5, None, 30), (5, 4, None), (5, None, None)]
    size = lambda mode, saving: [] if saving is None else [(1, mode, 1000, 1000 - 10 * saving)]
    estimates = spark.createDataFrame(
        [("s", 5, i, size("ROW", r) + size("PAGE", p)) for i, (_, r, p) in enumerate(cases)],
        "server_name string, database_id int, object_id int, compression_estimates "
        "array<struct<index_id int, mode string, sample_current_kb long, sample_requested_kb long>>")
    df = spark.createDataFrame([idx(i, c[0]) for i, c in enumerate(cases)], INDEX_SNAPSHOTS)
    got = {r["object_id"]: r["advice"] for r in compression_advice(df, estimates).collect()}
    assert list(dict(sorted(got.items())).values()) == ["PAGE", "ROW", "ROW", "PAGE", "NONE", "PAGE", "ROW", "NONE"]


def test_metric_numbers_and_daily_cpu(spark):
    from pyspark.sql import functions as F

    from fleetwatch.reports.alerts import metric_number

    df = spark.createDataFrame([("37.5%",), (" 1,204 /sec",), ("n/a",), (None,)], "t string")
    assert [r["v"] for r in df.select(metric_number(F.col("t")).alias("v")).collect()] == [37.5, 1204.0, None, None]


def test_html_wait_report_escapes_cells(spark):
    from fleetwatch.reports.waits import html_wait_report
    from fleetwatch.schemas import FLEET_SERVERS, WAIT_SNAPSHOTS

    t = DAY
    waits = spark.createDataFrame([("s<1>", t, "LCK_M_X", 3, 300, 10, 5), ("s<1>", t, "A&B", 1, 100, 1, 0)],
                                  WAIT_SNAPSHOTS)
    srv = spark.createDataFrame([("s<1>", "PROD ", "16", None, 4, 1, t, t)], FLEET_SERVERS)
    html = html_wait_report(waits, srv, "2026-12-01 00:00:00").first()["html"]
    assert "<h2>s&lt;1&gt; prod</h2>" in html and "A&amp;B" in html and "<td>LCK_M_X</td>" in html
    assert html.index("LCK_M_X") < html.index("A&amp;B")
