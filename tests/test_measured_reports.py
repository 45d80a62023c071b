"""Reports over session samples, daily server reports and the object catalog, against plain versions of
their rules. All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql.types import ArrayType, StructType

from fleetwatch.reports import alerts, index_advice, indexes, notices, pages, security, sessions
from fleetwatch.schemas import TABLES
from fleetwatch.streaming import check_alerts

T0 = dt.datetime(2026, 11, 10)


def filled(kind, value):
    """``value`` as a row of the type ``kind``: absent fields are NULL, absent lists empty."""
    if isinstance(kind, StructType):
        assert set(value) <= set(kind.names)
        return tuple(filled(f.dataType, value.get(f.name, [] if isinstance(f.dataType, ArrayType) else None)) for f in kind)
    if isinstance(kind, ArrayType) and value is not None:
        return [filled(kind.elementType, v) for v in value]
    return value


def table(spark, name, *rows):
    return spark.createDataFrame([filled(TABLES[name], {"server_name": "s"} | r) for r in rows], TABLES[name])


def elements(spark, name, *rows):
    """Elements of a list of the daily reports, as rows of server s."""
    kind = TABLES["server_reports"][name].dataType.elementType
    schema = StructType().add("server_name", "string")
    for f in kind:
        schema.add(f)
    return spark.createDataFrame([("s", *filled(kind, r)) for r in rows], schema)


def test_effective_permissions_equal_a_graph_walk(spark):
    pick = random.Random(11)
    roles, users = list(range(100, 112)), list(range(1, 7))
    names = {0: "public", **{u: f"user{u}" for u in users}, **{r: f"role{r}" for r in roles}}
    # random nesting, with cycles
    member_of = {(m, r) for m in [*users, *roles] for r in pick.sample(roles, 2) if m != r} | {(100, 101), (101, 100)}
    places = [("DATABASE", None, None, None), ("SCHEMA", "a", None, None), ("SCHEMA", "b", None, None),
              ("OBJECT_OR_COLUMN", "a", 10, None), ("OBJECT_OR_COLUMN", "a", 10, 1), ("OBJECT_OR_COLUMN", "b", 20, None)]
    states = ["GRANT", "GRANT", "GRANT_WITH_GRANT_OPTION", "DENY"]
    grants = {(pick.choice([0, *users, *roles]), pick.choice(["SELECT", "UPDATE"]), pick.choice(places), pick.choice(states)) for _ in range(40)}

    def walk(p):
        seen, todo = {p, 0}, [p]
        while todo:
            for r in (r for m, r in member_of if m == todo[0] and r not in seen):
                seen.add(r)
                todo.append(r)
            todo.pop(0)
        return seen

    expected = set()
    for p in names:
        mine = [(perm, place, state) for g, perm, place, state in grants if g in walk(p)]
        for perm, place in {(a, b) for a, b, _ in mine}:
            # a place lies under another if that one names nothing else than it does
            above = [q for q in places if all(x is None or x == y for x, y in zip(q[1:], place[1:]))]
            said = {s for a, b, s in mine if a == perm and (b == place)}
            denied = any(a == perm and b in above and s == "DENY" for a, b, s in mine)
            expected.add((names[p], perm, place[1], place[2] and "ten" if place[2] == 10 else place[2] and "twenty", place[3] and "c1",
                          "DENY" if denied else "GRANT_WITH_GRANT_OPTION" if "GRANT_WITH_GRANT_OPTION" in said else "GRANT"))
        if not mine:
            expected.add((names[p], None, None, None, None, None))
    objects = table(spark, "object_catalog", *[
        {"database_id": 5, "object_id": i, "schema_name": s, "object_name": n, "column_catalog": [{"column_id": 1, "column_name": "c1"}]}
        for i, s, n in [(10, "a", "ten"), (20, "b", "twenty")]])
    found = security.effective_permissions(
        elements(spark, "database_principals", *[{"database_id": 5, "principal_id": p, "name": n} for p, n in names.items()]),
        elements(spark, "role_members", *[{"database_id": 5, "role_principal_id": r, "member_principal_id": m} for m, r in member_of]),
        elements(spark, "permission_grants", *[
            {"database_id": 5, "grantee_principal_id": g, "permission_name": perm, "state_desc": state, "class_desc": kind,
             "object_id": obj, "column_id": col, "schema_name": schema if obj is None else None}
            for g, perm, (kind, schema, obj, col), state in grants]),
        objects, table(spark, "db_catalog", {"database_id": 5, "name": "Sales"})).collect()
    rows = [(r["principal_name"], r["permission_name"], r["schema_name"], r["object_name"], r["column_name"], r["state"]) for r in found]
    assert len(rows) == len(expected) and set(rows) == expected


def test_logins_and_users(spark):
    logins = elements(spark, "server_logins", {"login_name": "App", "sid": "0x1", "is_disabled": False, "server_roles": ["sysadmin"]},
                      {"login_name": "old", "sid": "0x2", "is_disabled": True, "server_permissions": ["CONTROL SERVER"]},
                      {"login_name": "ops", "sid": "0x3", "server_permissions": ["CONTROL SERVER"], "server_roles": None})
    users = elements(spark, "database_principals", *[
        {"database_id": 5, "principal_id": i, "name": n, "sid": sid, "authentication_type_desc": kind}
        for i, (n, sid, kind) in enumerate([("app", "0x9", "INSTANCE"), ("app2", "0x1", "INSTANCE"), ("dbo", "0x8", "INSTANCE"),
                                            ("own", "0x7", "DATABASE"), ("gone", "0x6", "WINDOWS"), ("public", None, "NONE")])])
    names = table(spark, "db_catalog", {"database_id": 5, "name": "Sales"})
    lost = {(r["user_name"], r["same_name_login"]) for r in security.orphaned_users(users, logins, names).collect()}
    assert lost == {("app", "App"), ("gone", None)}
    matrix = {r["login_name"]: (r["sysadmin"], r["dbcreator"], r["control_server"]) for r in security.role_matrix(logins).collect()}
    assert matrix == {"App": ("Y", "N", "N"), "ops": ("N", "N", "Y")}
    inventory = {r["login_name"]: (r["databases"], r["database_names"]) for r in security.login_inventory(logins, users, names).collect()}
    assert inventory == {"App": (1, ["Sales"]), "old": (0, []), "ops": (0, [])}


def test_page_splits_follow_a_page_to_its_new_owner(spark):
    split = lambda hour, page=7: {"event_time": T0 + dt.timedelta(hours=hour), "database_id": 5, "file_id": 1, "page_id": page}
    owner = lambda obj: [{"database_id": 5, "file_id": 1, "page_id": 7, "object_id": obj, "index_id": 1}]
    reports = table(spark, "server_reports",
                    {"report_time": T0, "page_map": owner(10)},
                    {"report_time": T0 + dt.timedelta(days=1), "page_map": owner(20), "page_splits": [split(-5), split(1), split(1), split(23), split(2, 8)]},
                    {"report_time": T0 + dt.timedelta(days=2), "page_splits": [split(24), split(30), split(23)]})
    found = pages.page_split_objects(reports, table(spark, "object_catalog", {"database_id": 5, "object_id": 20, "object_name": "new"}),
                                     table(spark, "index_snapshots"), table(spark, "db_catalog", {"database_id": 5, "name": "Sales"}))
    assert {(r["object_id"], r["object_name"], r["splits"], r["pages"]) for r in found.collect()} == {
        (10, None, 3, 1), (20, "new", 2, 1), (None, None, 1, 1)}


def test_buffer_pool_usage_counts_pages_once(spark):
    page = lambda db, n, dirty=False: {"database_id": db, "file_id": 1, "page_id": n, "is_modified": dirty}
    numbers = [0, 1, 32767, 32768, 32769, 10 ** 9]
    old = {"report_time": T0, "buffer_pages": [page(9, 1)]}
    new = {"report_time": T0 + dt.timedelta(days=1), "buffer_pages": [
        *[page(5, n) for n in numbers], *[page(5, n) for n in numbers], page(5, 77, True), page(32767, 1)]}
    reports = table(spark, "server_reports", old, new, new, {"report_time": T0 + dt.timedelta(days=2)})
    found = {r["database_name"]: r for r in pages.buffer_pool_usage(reports, table(spark, "db_catalog", {"database_id": 5, "name": "Sales"})).collect()}
    assert {k: (r["pages"], r["modified_mb"] * 128) for k, r in found.items()} == {"Sales": (7, 1), "resource database": (1, 0)}
    assert sum(r["percent_of_pool"] for r in found.values()) == pytest.approx(100)


PLAN = """<ShowPlanXML><RelOp NodeId="0" PhysicalOp="Sort"><RelOp NodeId="1" PhysicalOp="Join"><RelOp NodeId="2" PhysicalOp="Scan"/>
<RelOp NodeId="3" PhysicalOp="Seek"/></RelOp></RelOp></ShowPlanXML>"""


def test_operator_progress(spark):
    profile = lambda node, thread, rows, estimate: {"node_id": node, "thread_id": thread, "row_count": rows, "estimate_row_count": estimate}
    samples = table(spark, "session_samples", {
        "collected_at": T0, "session_id": 60, "plan_handle": "p", "query_profiles": [
            profile(0, 0, 0, 0), profile(1, 0, 5, 0), profile(1, 1, 5, 0), profile(1, 2, 10, 8), profile(2, 0, 30, 60), profile(3, 0, 10, 29)]},
        {"collected_at": T0, "session_id": 61, "plan_handle": "unknown", "query_profiles": [profile(0, 0, 1, 4)]})
    plans = table(spark, "plan_cache", {"collected_at": T0, "plan_handle": "p", "query_plan": PLAN})
    found = {(r["session_id"], r["node_id"]): (r["threads"], r["percent_complete"], r["subtree_percent_complete"])
             for r in sessions.operator_progress(samples, plans).collect()}
    assert found == {(60, 0): (1, 0.0, 60.0), (60, 1): (3, 200.0, pytest.approx(6000 / 99)), (60, 2): (1, 50.0, 50.0),
                     (60, 3): (1, pytest.approx(1000 / 29), pytest.approx(1000 / 29)), (61, 0): (1, 25.0, None)}


def test_open_transactions_join_their_sightings(spark):
    def seen(day, session, ident, begin, records, text=None):
        return {"collected_at": T0 + dt.timedelta(days=day), "session_id": session, "batch_text": text,
                "statement_start_offset": text and 0, "statement_end_offset": text and -1,
                "session_transactions": [{"transaction_id": ident, "database_id": 5, "begin_time": begin, "transaction_state": 2, "log_record_count": records}] * 2}
    samples = table(spark, "session_samples", seen(0, 60, 1, T0, 5, "UPDATE x"), seen(1, 60, 1, T0, 9), seen(0, 61, 2, T0, 1),
                    seen(1, 62, 3, T0 - dt.timedelta(days=3), 7), {"collected_at": T0 + dt.timedelta(days=1), "session_id": 70})
    found = [(r["session_id"], r["sightings"], r["age_seconds"], r["log_record_count"], r["log_records_added"], r["last_statement"])
             for r in sessions.open_transactions(samples, table(spark, "db_catalog")).collect()]
    assert found == [(62, 1, 4 * 86400, 7, 0, None), (60, 2, 86400, 9, 4, "UPDATE x")]


def test_running_requests_take_the_plan_of_their_time(spark):
    text = "SELECT 1;SELECT 'é'"
    request = lambda day, session, cpu, **more: {
        "collected_at": T0 + dt.timedelta(days=day), "session_id": session, "request_start_time": T0, "cpu_time_ms": cpu, "plan_handle": "p",
        "batch_text": text, "statement_start_offset": 18, "statement_end_offset": -1} | more
    samples = table(spark, "session_samples", request(1, 60, 10), request(3, 60, 30), request(-2, 61, 99), request(3, 62, 50, plan_handle=None),
                    {"collected_at": T0, "session_id": 63})
    plans = table(spark, "plan_cache", *[{"collected_at": T0 + dt.timedelta(days=d), "plan_handle": "p", "query_plan": f"day {d}"} for d in (0, 2, 4)])
    found = [(r["session_id"], r["cpu_time_ms"], r["statement"], r["query_plan"]) for r in sessions.running_requests(samples, plans).collect()]
    assert found == [(61, 99, "SELECT 'é'", "day 0"), (62, 50, "SELECT 'é'", None), (60, 30, "SELECT 'é'", "day 2")]


def test_waits_and_locks(spark):
    lock = lambda mode, status, resource=None: {"resource_type": "OBJECT", "database_id": 5, "object_id": 10, "resource_description": resource,
                                                "request_mode": mode, "request_status": status}
    wait = lambda kind, ms, resource=None, blocker=None: {"exec_context_id": 0, "wait_type": kind, "wait_duration_ms": ms,
                                                          "resource_description": resource, "blocking_session_id": blocker}
    row = lambda session, user=True, **more: {"collected_at": T0, "session_id": session, "is_user_process": user, "database_id": 5, "login_name": "a"} | more
    samples = table(spark, "session_samples",
                    row(60, lock_requests=[lock("X", "GRANT")]), row(61, lock_requests=[lock("S", "WAIT")]),
                    row(62, lock_requests=[lock("U", "WAIT")], task_waits=[wait("LCK_M_U", 9, None, 61)] * 2),
                    row(63, task_waits=[wait("PAGELATCH_UP", 5, f"2:1:{p}") for p in (1, 2, 3, 4, 8088, 511232, 511233)]),
                    row(64, task_waits=[wait("PAGELATCH_UP", 5, "5:1:1"), wait("CXPACKET", 7, "exchangeEvent id=x nodeId=24")]),
                    row(5, False, task_waits=[wait("PAGELATCH_UP", 5, "2:1:1"), wait("LAZYWRITER_SLEEP", 99)]))
    objects = table(spark, "object_catalog", {"database_id": 5, "object_id": 10, "object_name": "Order"})
    names = table(spark, "db_catalog", {"database_id": 5, "name": "Sales"})
    locks = {(r["session_id"], r["request_mode"], r["blocking_session_id"], r["held_mode"], r["object_name"])
             for r in sessions.blocked_locks(samples, objects, names).collect()}
    assert locks == {(61, "S", 60, "X", "Order"), (62, "U", 61, "X", "Order")}
    kinds = {r["page_id"]: r["page_type"] for r in sessions.allocation_contention(samples).collect()}
    assert kinds == {1: "PFS", 2: "GAM", 3: "SGAM", 4: "Not PFS, GAM or SGAM", 8088: "PFS", 511232: "GAM", 511233: "SGAM"}
    assert {r["node_id"] for r in sessions.waiting_tasks(samples).collect()} == {None, 24}
    assert sessions.user_waits(samples).first()["wait_duration_ms"] == 9
    assert sessions.connection_counts(samples, names).first()["connections"] == 6


SCHEDULES = {  # codes by field order of the schedule rules, and what they mean
    (1, 0, 0, 0, 0, 0): "Once on 2026-11-29 at 04:25:10",
    (4, 1, 1, 0, 0, 0): "Every day at 04:25:10",
    (4, 3, 4, 15, 0, 0): "Every 3 days, every 15 minutes between 04:25:10 and 23:59:59",
    (8, 2 | 32, 1, 0, 0, 1): "Every week on Monday, Friday at 04:25:10",
    (8, 1, 8, 1, 0, 2): "Every 2 weeks on Sunday, every hour between 04:25:10 and 23:59:59",
    (16, 10, 2, 30, 0, 1): "Every month on day 10, every 30 seconds between 04:25:10 and 23:59:59",
    (32, 3, 1, 0, 2, 1): "Every month on the second Tuesday at 04:25:10",
    (32, 10, 1, 0, 16, 3): "Every 3 months on the last weekend day at 04:25:10",
    (64, 0, 0, 0, 0, 0): "When the agent starts",
    (128, 0, 0, 0, 0, 0): "When the processors are idle",
}


def test_missing_indexes_are_merged(spark):
    hint = lambda n, equal, unequal, incl, cost=1.0, seeks=10: {
        "index_handle": n, "equality_columns": equal, "inequality_columns": unequal, "included_columns": incl, "avg_total_user_cost": cost,
        "avg_user_impact": 50.0, "user_seeks": seeks, "user_scans": 0}
    objects = table(spark, "object_catalog", {"database_id": 5, "object_id": 10, "schema_name": "dbo", "object_name": "T", "missing_index_stats": [
        hint(1, ["[a]"], None, ["[x]"]), hint(2, ["[a]"], ["[b]"], ["[y]"], 3.0), hint(3, ["[a]", "[b]"], None, None), hint(4, ["[a]"], ["[c]"], ["[b]"]),
        hint(5, None, ["[d]"], None, seeks=0), hint(6, None, None, ["[d]"]), hint(7, ["[e]]f]"], None, None, 0.1)]})
    found = {tuple(r["key_columns"]): (r["included_columns"], r["suggestions"], round(r["score"], 6), r["advice_rank"], r["create_statement"])
             for r in index_advice.missing_index_advice(objects, table(spark, "db_catalog", {"database_id": 5, "name": "Sales"})).collect()}
    assert found == {
        ("a", "b"): (["x", "y"], 3, 25.0, 1, "CREATE INDEX [IX_T_a_b] ON [Sales].[dbo].[T] ([a], [b]) INCLUDE ([x], [y])"),
        ("a", "c"): (["b"], 1, 5.0, 2, "CREATE INDEX [IX_T_a_c] ON [Sales].[dbo].[T] ([a], [c]) INCLUDE ([b])"),
        ("e]]f",): ([], 1, 0.5, 3, "CREATE INDEX [IX_T_e]]]]f] ON [Sales].[dbo].[T] ([e]]]]f])")}
    index = lambda i, key, incl: {"collected_at": T0, "database_id": 5, "object_id": 10, "index_id": i, "key_columns": key, "included_columns": incl}
    left = lambda *have: {tuple(r["key_columns"]) for r in index_advice.index_build_plan(objects, table(spark, "index_snapshots", *have)).collect()}
    assert left(index(2, ["a", "b", "x"], ["y"]), index(3, ["a", "c"], [])) == {("a", "c"), ("e]]f",)}
    assert left(index(1, ["a", "c", "q"], [])) == {("a", "b"), ("e]]f",)}


def test_notices(spark):
    item = lambda n, status: {"mailitem_id": n, "sent_status": status, "send_request_date": T0}
    line = lambda n, item, hour, text: {"log_id": n, "mailitem_id": item, "log_date": T0 + dt.timedelta(hours=hour), "description": text}
    reports = table(spark, "server_reports", {"report_time": T0, "mail_items": [item(1, "failed"), item(2, "sent"), item(3, "failed")],
                                              "mail_log": [line(1, 1, 5, "later"), line(2, 1, 1, "first"), line(3, None, 1, "other")]})
    assert {(r["mailitem_id"], r["errors"]) for r in notices.failed_mail(reports).collect()} == {(1, "first\nlater"), (3, None)}
    checks = elements(spark, "health_checks", *[{"check_id": i, "check_name": n, "check_enabled": e} for i, n, e in [(1, "a", True), (2, "Log Backup", True), (3, "c", False)]])
    lost = notices.unrouted_checks(checks, elements(spark, "check_routes", {"check_id": 1, "action_id": 1})).collect()
    assert [(r["check_id"], r["suggested_every_failure"]) for r in lost] == [(2, True)]


def test_alert_decisions():
    minute = 60_000
    rules = {"every_failure": False, "recovery": True, "repeat_period_minutes": 30, "hourly_limit": 3}
    fresh = lambda **more: rules | {"status": "OK", "value": None, "due": None, "sent": []} | more
    results = [(0, 1.0, "OK"), (10, 5.0, "WARNING"), (20, 5.0, "WARNING"), (25, 9.0, "CRITICAL"), (100, 1.0, "OK"), (110, 1.0, "OK")]
    results = [(t * minute, v, s) for t, v, s in results]
    expected = [(10, "send"), (25, "send"), (55, "repeat"), (85, "repeat"), (100, "recover")]
    kept = fresh()
    assert [(t // minute, a) for t, *_, a in check_alerts.decide(kept, results, 200 * minute)] == expected
    # however the results are cut into batches, the decisions are the same
    for cut in range(len(results) + 1):
        state, first = fresh(), results[:cut]
        until = first[-1][0] if first else -1
        got = check_alerts.decide(state, first, until) + check_alerts.decide(state, results[cut:], 200 * minute)
        assert [(t // minute, a) for t, *_, a in got] == expected
    every = check_alerts.decide(fresh(every_failure=True, repeat_period_minutes=None), [(t * minute, 9.0, "CRITICAL") for t in range(0, 70, 10)], 70 * minute)
    assert [a for *_, a in every] == ["send"] * 3 + ["capped"] * 3 + ["send"]


def test_alert_stream_restarts_without_repeating(spark, scratch):
    def write(day, *results):
        hits = [{"check_id": 1, "check_time": T0 + dt.timedelta(minutes=m), "check_value": v} for m, v in results]
        table(spark, "server_reports", {"report_time": T0 + dt.timedelta(days=day), "check_results": hits}).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    checks = elements(spark, "health_checks", {"check_id": 1, "check_enabled": True, "threshold_warning": ">60", "threshold_critical": " >= 90.5"})
    routes = elements(spark, "check_routes", {"check_id": 1, "action_id": 1, "every_failure": False, "recovery": True, "repeat_period_minutes": None},
                      {"check_id": 1, "action_id": 2, "every_failure": False, "recovery": False, "repeat_period_minutes": 20})

    def run():
        rows = check_alerts.check_alerts_stream(spark, f"{scratch}/in", checks, routes, f"{scratch}/out", f"{scratch}/checkpoint").collect()
        return sorted((r["action_id"], int((r["decided_at"].replace(tzinfo=None) - T0).total_seconds() // 60), r["status"], r["action"]) for r in rows)

    write(0, (10, 70.0), (0, 5.0), (10, 70.0), (5, None))
    first = [(1, 10, "WARNING", "send"), (2, 10, "WARNING", "send")]
    assert run() == first
    assert run() == first
    write(1, (50, 1.0), (40, 90.5))
    assert run() == sorted([*first, (1, 40, "CRITICAL", "send"), (1, 50, "OK", "recover"), (2, 30, "WARNING", "repeat"), (2, 40, "CRITICAL", "send")])


def test_data_dictionary(spark):
    index = lambda i, kind, unique, key, incl: {"collected_at": T0, "database_id": 5, "object_id": 10, "index_id": i, "type_desc": kind,
                                                "is_unique": unique, "key_columns": key, "included_columns": incl}
    column = lambda i, name, text: {"column_id": i, "column_name": name, "data_type": "int", "is_nullable": i > 1, "description": text}
    objects = table(spark, "object_catalog",
                    {"database_id": 5, "object_id": 10, "object_name": "T", "fulltext_catalog": "ft", "description": " ",
                     "column_catalog": [column(1, "id", " key "), column(2, "day", ""), column(3, "note", None)]},
                    {"database_id": 5, "object_id": 11, "is_ms_shipped": True, "column_catalog": [column(1, "id", None)]})
    have = table(spark, "index_snapshots", index(1, "CLUSTERED", True, ["day", "id"], []), index(2, "NONCLUSTERED", False, ["day"], ["id"]))
    found = indexes.data_dictionary(objects, have, table(spark, "db_catalog", {"database_id": 5, "name": "Sales"})).collect()
    assert {(r["column_name"], r["clustered_key_ordinal"], r["in_unique_key"], r["key_of_indexes"], r["included_in_indexes"], r["is_nullable"],
             r["description"], r["object_description"], r["is_fulltext_indexed"]) for r in found} == {
        ("id", 2, True, 1, 1, False, "key", None, True), ("day", 1, True, 2, 0, True, None, None, True), ("note", None, False, 0, 0, True, None, None, True)}


def test_daily_metrics_read_numbers_from_text(spark):
    finding = lambda hour, text: {"check_date": T0 + dt.timedelta(hours=hour), "finding": "CPU", "details": text}
    reports = table(spark, "server_reports", {"report_time": T0, "health_findings": [finding(1, "9%"), finding(5, " 19.5%. More text"), finding(5, " 19.5%. More text")]},
                    {"report_time": T0 + dt.timedelta(days=1), "health_findings": [finding(30, None)]})
    assert sorted((r["day"].day, r["value"], r["samples"]) for r in alerts.daily_metrics(reports).collect()) == [(10, 19.5, 2), (11, None, 1)]


def test_server_reports_become_history_tables(spark, scratch):
    from fleetwatch.sources.ingest import ingest_server_reports

    split = {"event_time": T0, "database_id": 5, "page_id": 7}
    login = {"login_name": "a", "server_roles": ["x"], "server_permissions": None}
    day = lambda n, **lists: {"report_time": T0 + dt.timedelta(days=n)} | lists
    reports = table(spark, "server_reports", day(0, page_splits=[split, split]), day(1, page_splits=[split], server_logins=[login, login]),
                    day(1, server_name="t", page_splits=[split]), day(2))
    reports.write.parquet(f"{scratch}/in")
    load = lambda: {(r["list_name"], r["report_date"].day): tuple(r)[2:] for r in ingest_server_reports(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    expected = {("page_splits", 10): (1, 1, 1), ("page_splits", 11): (2, 2, 0), ("server_logins", 11): (1, 1, 1)}
    assert load() == expected and load() == expected
    kept = spark.read.parquet(f"{scratch}/out/server_logins").collect()
    assert [(r["server_name"], r["server_roles"], r["report_time"].day) for r in kept] == [("s", ["x"], 11)]


def test_alert_report_shows_statements_cached_during_the_spike(spark):
    record = {"collected_at": T0 + dt.timedelta(minutes=1), "ring_buffer_type": "RING_BUFFER_SCHEDULER_MONITOR", "record_id": 1, "timestamp_ticks": 0,
              "ms_ticks": 0, "record": "<Record id='1'><SchedulerMonitorEvent><SystemHealth><ProcessUtilization>90</ProcessUtilization>"
                                       "<SystemIdle>5</SystemIdle></SystemHealth></SchedulerMonitorEvent></Record>"}
    stat = lambda hour, plan, cached, work: {
        "collected_at": T0 + dt.timedelta(hours=hour), "plan_handle": plan, "query_hash": plan, "statement_start_offset": 0, "statement_end_offset": -1,
        "creation_time": T0 + dt.timedelta(hours=cached), "execution_count": work, "total_worker_time": work, "total_elapsed_time": work,
        "total_logical_reads": work, "total_physical_reads": work, "total_logical_writes": work}
    stats = table(spark, "query_stat_snapshots", stat(-1, "old", -9, 100), stat(1, "old", -9, 130), stat(1, "fresh", 0, 70), stat(1, "missed", -5, 999))
    report = alerts.cpu_alert_report(table(spark, "cpu_ring_buffer", record), stats, table(spark, "plan_cache"), table(spark, "index_snapshots")).collect()
    assert len(report) == 1 and report[0]["statements"] == 2
    html = report[0]["html"]
    assert html.index("<td>fresh</td>") < html.index("<td>old</td>") and "<td>70</td>" in html and "<td>30</td>" in html and "missed" not in html
