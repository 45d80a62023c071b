"""Plan reports against an independent walk of every latest cached plan, and a made-up plan."""

import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from fleetwatch.plans import reports
from fleetwatch.schemas import PLAN_CACHE
from fleetwatch.sources.tables import read_table

NS = "{http://schemas.microsoft.com/sqlserver/2004/07/showplan}"


def latest_plans(folder):
    rows = pq.read_table(os.path.join(folder, "plan_cache.parquet")).to_pylist()
    newest = {}
    for r in rows:
        newest[r["server_name"]] = max(newest.get(r["server_name"], r["collected_at"]), r["collected_at"])
    out = {}
    for r in rows:
        if r["collected_at"] == newest[r["server_name"]] and r["query_plan"] is not None:
            try:
                out[(r["server_name"], r["plan_handle"])] = (r, ET.fromstring(r["query_plan"]))
            except ET.ParseError:
                pass
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_reports_match_an_independent_walk(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    plans = latest_plans(folder)
    pc = read_table(spark, folder, "plan_cache")
    relops = sum(len(list(root.iter(NS + "RelOp"))) for _, root in plans.values())
    assert reports.plan_operators(pc).count() == relops
    parallel = {k for k, (r, root) in plans.items() if r["cacheobjtype"] == "Compiled Plan"
                and any(op.get("Parallel", "").lower() in ("1", "true") for op in root.iter(NS + "RelOp"))}
    assert {(r["server_name"], r["plan_handle"]) for r in reports.parallel_plans(pc).collect()} == parallel
    converts = sum(len(list(root.iter(NS + "PlanAffectingConvert"))) for _, root in plans.values())
    assert reports.implicit_conversions(pc).count() == converts
    groups = {k: len(list(root.iter(NS + "MissingIndexGroup"))) for k, (_, root) in plans.items()}
    got = {(r["server_name"], r["plan_handle"]): r["group_count"] for r in reports.missing_index_plans(pc).collect()}
    assert got == {k: v for k, v in groups.items() if v > 0}


def test_operator_tree_depth_parents_and_lookups(spark):
    # a made-up plan for the test: nested operators reached through an intermediate element
    plan = ('<ShowPlanXML xmlns="http://schemas.microsoft.com/sqlserver/2004/07/showplan"><BatchSequence><Batch>'
            '<Statements><StmtSimple StatementSubTreeCost="2.5"><QueryPlan>'
            '<Warnings><PlanAffectingConvert ConvertIssue="Seek Plan" Expression="CONVERT_IMPLICIT(int,[a].[b],0) &gt; 1"/></Warnings>'
            '<RelOp NodeId="0" PhysicalOp="Nested Loops" LogicalOp="Inner Join" EstimateRows="10" Parallel="true" '
            'EstimatedTotalSubtreeCost="2.5"><NestedLoops>'
            '<RelOp NodeId="1" PhysicalOp="Clustered Index Seek" LogicalOp="Clustered Index Seek" EstimateRows="1" '
            'Parallel="0" EstimatedTotalSubtreeCost="0.1"><OutputList><ColumnReference Column="Z"/>'
            '<ColumnReference Column="A"/><ColumnReference Column="Z"/></OutputList>'
            '<IndexScan Lookup="1"><Object Database="[db]" Schema="[dbo]" Table="[T]" Index="[PK_T]"/></IndexScan></RelOp>'
            '<RelOp NodeId="2" PhysicalOp="Index Seek" LogicalOp="Index Seek" EstimateRows="3" Parallel="0" '
            'EstimatedTotalSubtreeCost="0.2"><IndexScan Lookup="true"><Object Database="[db]" Schema="[sys]" '
            'Table="[s]" Index="[i]"/></IndexScan></RelOp>'
            '</NestedLoops></RelOp></QueryPlan></StmtSimple></Statements></Batch></BatchSequence></ShowPlanXML>')
    import datetime as dt

    t = dt.datetime(2026, 11, 1)
    pc = spark.createDataFrame([("s", t, "0x01", "Adhoc", "Compiled Plan", 3, 1, 100, 5, None, plan),
                                ("s", t, "0x02", "Adhoc", "Compiled Plan", 1, 1, 100, 5, None, plan[:80])],
                               PLAN_CACHE)
    ops = {r["node_id"]: (r["parent_node_id"], r["depth"], r["is_parallel"]) for r in reports.plan_operators(pc).collect()}
    assert ops == {0: (None, 0, True), 1: (0, 1, False), 2: (0, 1, False)}
    lk = reports.key_lookups(pc).collect()
    assert [(r["node_id"], r["table_name"], r["output_columns"]) for r in lk] == [(1, "[T]", "A, Z")]
    conv = reports.implicit_conversions(pc).first()
    assert conv["expression"] == "CONVERT_IMPLICIT(int,[a].[b],0) > 1"
    assert [r["plan_handle"] for r in reports.parallel_plans(pc).collect()] == ["0x01"]
