"""Showplan shredding on executors.

A plan is a tree of ``RelOp`` elements of any depth in the showplan default namespace, which a
fixed ``from_xml`` schema cannot describe. Plans are shredded by vectorized Python stages
(``mapInPandas`` / pandas UDFs) with the standard XML library, once per distinct cached plan;
everything before and after (latest snapshot, joins, filters) stays in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.functions.xmltree import local, parse

PLAN_INPUT = ["server_name", "plan_handle", "objtype", "usecounts", "query_plan"]
SCAN_OPS = {"Index Scan", "Clustered Index Scan", "Table Scan"}


def _flag(v) -> bool:
    return v is not None and v.strip().lower() in ("1", "true")


def _num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _int(v):
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def _children(el, name):
    return [c for c in el if local(c.tag) == name]


def walk_operators(root):
    """Yield (relop, parent_node_id, depth) for every RelOp, depth-first in document order."""
    stack = [(root, None, 0)]
    while stack:
        el, parent, depth = stack.pop()
        if local(el.tag) == "RelOp":
            yield el, parent, depth
            parent, depth = _int(el.get("NodeId")), depth + 1
        stack.extend((c, parent, depth) for c in reversed(list(el)))


SUMMARY = T.StructType([
    T.StructField("ok", T.BooleanType()), T.StructField("has_parallel", T.BooleanType()),
    T.StructField("has_scan", T.BooleanType()), T.StructField("missing_groups", T.IntegerType()),
    T.StructField("max_impact", T.DoubleType()),
])


def _summary(doc):
    root = parse(doc)
    if root is None:
        return (False, None, None, None, None)
    par = scan = False
    groups, impact = 0, None
    for el in root.iter():
        name = local(el.tag)
        if name == "RelOp":
            par = par or _flag(el.get("Parallel"))
            scan = scan or el.get("PhysicalOp") in SCAN_OPS
        elif name == "MissingIndexGroup":
            groups += 1
            v = _num(el.get("Impact"))
            if v is not None:
                impact = v if impact is None else max(impact, v)
    return (True, par, scan, groups, impact)


@F.pandas_udf(SUMMARY)
def plan_summary(docs: pd.Series) -> pd.DataFrame:
    """Per plan: well-formed?, any parallel operator, any scan operator, missing-index groups and
    their largest impact."""
    out = pd.DataFrame([_summary(d) for d in docs], columns=[f.name for f in SUMMARY.fields])
    out["missing_groups"] = out["missing_groups"].astype("Int32")
    return out


OPERATOR_SCHEMA = T.StructType([
    T.StructField("server_name", T.StringType()), T.StructField("plan_handle", T.StringType()),
    T.StructField("node_id", T.IntegerType()), T.StructField("parent_node_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()), T.StructField("physical_op", T.StringType()),
    T.StructField("logical_op", T.StringType()), T.StructField("estimate_rows", T.DoubleType()),
    T.StructField("subtree_cost", T.DoubleType()), T.StructField("is_parallel", T.BooleanType()),
    T.StructField("is_lookup", T.BooleanType()), T.StructField("object_database", T.StringType()),
    T.StructField("object_schema", T.StringType()), T.StructField("object_table", T.StringType()),
    T.StructField("object_index", T.StringType()), T.StructField("output_columns", T.StringType()),
])


def _operators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in OPERATOR_SCHEMA.fields]
    for pdf in batches:
        rows = []
        for server, handle, doc in zip(pdf["server_name"], pdf["plan_handle"], pdf["query_plan"]):
            root = parse(doc)
            if root is None:
                continue
            for op, parent, depth in walk_operators(root):
                scans = _children(op, "IndexScan")
                scan = scans[0] if scans else None
                objs = _children(scan, "Object") if scan is not None else []
                obj = objs[0] if objs else None
                outs = _children(op, "OutputList")
                names = sorted({c.get("Column") for o in outs for c in _children(o, "ColumnReference")
                                if c.get("Column") is not None})
                rows.append((server, handle, _int(op.get("NodeId")), parent, depth, op.get("PhysicalOp"),
                             op.get("LogicalOp"), _num(op.get("EstimateRows")),
                             _num(op.get("EstimatedTotalSubtreeCost")), _flag(op.get("Parallel")),
                             scan is not None and _flag(scan.get("Lookup")),
                             *(obj.get(a) if obj is not None else None for a in ("Database", "Schema", "Table", "Index")),
                             ", ".join(names)))
        out = pd.DataFrame(rows, columns=cols)
        yield out.astype({"node_id": "Int32", "parent_node_id": "Int32", "depth": "Int32"})


def plan_operator_rows(plans: DataFrame) -> DataFrame:
    """One row per RelOp of each well-formed plan in ``plans`` (one row per distinct plan)."""
    return plans.select("server_name", "plan_handle", "query_plan").mapInPandas(_operators, OPERATOR_SCHEMA)


CONVERT_SCHEMA = T.StructType([
    T.StructField("server_name", T.StringType()), T.StructField("plan_handle", T.StringType()),
    T.StructField("convert_issue", T.StringType()), T.StructField("expression", T.StringType()),
])


def _conversions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for server, handle, doc in zip(pdf["server_name"], pdf["plan_handle"], pdf["query_plan"]):
            root = parse(doc)
            if root is None:
                continue
            for el in root.iter():
                if local(el.tag) == "PlanAffectingConvert":
                    rows.append((server, handle, el.get("ConvertIssue"), el.get("Expression")))
        yield pd.DataFrame(rows, columns=[f.name for f in CONVERT_SCHEMA.fields])


def plan_conversion_rows(plans: DataFrame) -> DataFrame:
    """One row per plan-affecting implicit conversion warning, at any depth."""
    return plans.select("server_name", "plan_handle", "query_plan").mapInPandas(_conversions, CONVERT_SCHEMA)


MISSING_SCHEMA = T.StructType([
    T.StructField("server_name", T.StringType()), T.StructField("plan_handle", T.StringType()),
    T.StructField("statement_cost", T.DoubleType()), T.StructField("impact", T.DoubleType()),
    T.StructField("database_name", T.StringType()), T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("equality_columns", T.StringType()),
    T.StructField("inequality_columns", T.StringType()), T.StructField("included_columns", T.StringType()),
])


def _missing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for server, handle, doc in zip(pdf["server_name"], pdf["plan_handle"], pdf["query_plan"]):
            root = parse(doc)
            if root is None:
                continue
            for stmt in root.iter():
                if local(stmt.tag) != "StmtSimple":
                    continue
                cost = _num(stmt.get("StatementSubTreeCost"))
                for group in stmt.iter():
                    if local(group.tag) != "MissingIndexGroup":
                        continue
                    impact = _num(group.get("Impact"))
                    for mi in _children(group, "MissingIndex"):
                        usage = {"EQUALITY": [], "INEQUALITY": [], "INCLUDE": []}
                        for cg in _children(mi, "ColumnGroup"):
                            usage.setdefault(cg.get("Usage"), []).extend(
                                c.get("Name") for c in _children(cg, "Column") if c.get("Name"))
                        rows.append((server, handle, cost, impact, mi.get("Database"), mi.get("Schema"),
                                     mi.get("Table"), ", ".join(usage["EQUALITY"]) or None,
                                     ", ".join(usage["INEQUALITY"]) or None, ", ".join(usage["INCLUDE"]) or None))
        yield pd.DataFrame(rows, columns=[f.name for f in MISSING_SCHEMA.fields])


def plan_missing_index_rows(plans: DataFrame) -> DataFrame:
    """One row per missing-index suggestion recorded in a plan, with its statement cost."""
    return plans.select("server_name", "plan_handle", "query_plan").mapInPandas(_missing, MISSING_SCHEMA)
