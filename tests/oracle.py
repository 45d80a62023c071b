"""Compare a Spark result with the rows of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["fleet_servers", "db_catalog", "wait_snapshots", "file_io_snapshots", "query_stat_snapshots",
          "plan_cache", "xe_events", "cpu_ring_buffer", "backup_history", "job_history",
          "error_log_lines", "index_snapshots", "lineitem", "orders", "customer", "part", "supplier",
          "documents", "query_store_runtime", "object_catalog", "session_samples", "server_reports"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, cols):
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5):
    """Return a description of the differences (empty string when equal)."""
    cols, drows = duckdb_rows(folder, sql)
    scols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        return f"columns differ: spark {scols} vs sql {cols}"
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(srows, scols), normalized(drows, cols)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}")
