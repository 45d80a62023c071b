"""Run one report from the command line.

    python -m fleetwatch list
    python -m fleetwatch <report> <tables folder> [<output folder>] [--format parquet|csv|json] [--show N]
                         [--work-dir <shared folder>]

The report reads its inputs from ``<tables folder>`` and its result is written to the output
folder (or shown with ``--show``).
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ["reports.backups", "reports.jobs", "reports.waits", "reports.fileio", "reports.cpu", "reports.events",
           "reports.logs", "reports.workload", "reports.indexes", "reports.quality", "reports.fulltext",
           "reports.inventory", "reports.alerts", "reports.security", "reports.sessions", "reports.pages",
           "reports.index_advice", "reports.notices", "reports.incidents", "plans.reports", "sources.ingest", "sources.merge", "sources.files",
           "streaming.captures", "streaming.aggregates", "streaming.check_alerts"]


def reports() -> dict:
    out = {}
    for m in MODULES:
        mod = importlib.import_module(f"fleetwatch.{m}")
        for name in dir(mod):
            if name.startswith("run_"):
                out.setdefault(name[4:], getattr(mod, name))
    return out


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="fleetwatch", description="Run a fleetwatch report.")
    p.add_argument("report")
    p.add_argument("tables", nargs="?")
    p.add_argument("output", nargs="?")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--show", type=int, default=0)
    p.add_argument("--work-dir", help="shared folder for tables, streams and checkpoints (spark.checkpoint.dir)")
    a = p.parse_args(argv)
    known = reports()
    if a.report == "list":
        print("\n".join(sorted(known)))
        return 0
    if a.report not in known or not a.tables:
        p.error(f"unknown report or missing tables folder; try 'list' ({len(known)} reports)")
    from fleetwatch.session import build_session

    spark = build_session(conf={"spark.checkpoint.dir": a.work_dir} if a.work_dir else None)
    if a.work_dir:
        spark.sparkContext.setCheckpointDir(a.work_dir)
    df = known[a.report](spark, a.tables)
    if a.show:
        df.show(a.show, truncate=False)
    if a.output:
        df.write.mode("overwrite").format(a.format).option("header", "true").save(a.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
