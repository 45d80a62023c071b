"""Plan-cache reports built on shredded showplans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.plans.showplan import (
    plan_conversion_rows,
    plan_missing_index_rows,
    plan_operator_rows,
    plan_summary,
)
from fleetwatch.reports.workload import latest_plans, latest_stats
from fleetwatch.sources.tables import read_table


def _plans_with_xml(plans: DataFrame) -> DataFrame:
    return latest_plans(plans).where(F.col("query_plan").isNotNull())


def _summarized(plans: DataFrame) -> DataFrame:
    return _plans_with_xml(plans).withColumn("_s", plan_summary("query_plan")).where(F.col("_s.ok"))


def parallel_plans(plans: DataFrame) -> DataFrame:
    """Cached compiled plans with at least one parallel operator."""
    p = _summarized(plans).where((F.col("cacheobjtype") == "Compiled Plan") & F.col("_s.has_parallel"))
    return p.select("server_name", "plan_handle", "objtype", "usecounts", "query_plan")


def scan_plans(plans: DataFrame, stats: DataFrame, database: str | None = None) -> DataFrame:
    """Cached plans that scan an index, clustered index or heap (of ``database`` when given, by the
    '[database]' reference in the plan text), with the statistics of their statements."""
    p = _summarized(plans).where(F.col("_s.has_scan"))
    if database is not None:
        p = p.where(F.lower("query_plan").contains(f"[{database.lower()}]"))
    s = latest_stats(stats).select("server_name", "plan_handle", "statement_start_offset", "execution_count",
                                   "total_worker_time", "total_logical_reads")
    return (p.join(s, ["server_name", "plan_handle"], "inner")
            .select("server_name", "plan_handle", "statement_start_offset", "execution_count",
                    "total_worker_time", "total_logical_reads", "usecounts", "query_plan"))


def missing_index_plans(plans: DataFrame) -> DataFrame:
    """Cached plans in which the optimizer recorded a missing index, with the number of suggestion
    groups and the largest estimated impact."""
    p = _summarized(plans).where(F.col("_s.missing_groups") > 0)
    return p.select("server_name", "plan_handle", "objtype", "usecounts",
                    F.col("_s.missing_groups").alias("group_count"), F.col("_s.max_impact").alias("max_impact"))


def implicit_conversions(plans: DataFrame) -> DataFrame:
    """One row per plan-affecting implicit conversion warning."""
    p = _plans_with_xml(plans)
    conv = plan_conversion_rows(p)
    return (conv.join(p.select("server_name", "plan_handle", "objtype", "usecounts"), ["server_name", "plan_handle"])
            .select("server_name", "plan_handle", "objtype", "usecounts", "convert_issue", "expression"))


def plan_operators(plans: DataFrame) -> DataFrame:
    """Every operator of every cached plan, at any depth, with its parent, depth, estimates and cost."""
    ops = plan_operator_rows(_plans_with_xml(plans))
    return ops.select("server_name", "plan_handle", "node_id", "parent_node_id", "depth", "physical_op",
                      "logical_op", "estimate_rows", "subtree_cost", "is_parallel")


def key_lookups(plans: DataFrame) -> DataFrame:
    """Key lookups outside the system schema, with the looked-up object, index and fetched columns."""
    ops = plan_operator_rows(_plans_with_xml(plans))
    ops = ops.where(F.col("is_lookup") & ~F.col("object_schema").eqNullSafe(F.lit("[sys]")))
    return ops.select("server_name", "plan_handle", "node_id", F.col("object_database").alias("database_name"),
                      F.col("object_schema").alias("schema_name"), F.col("object_table").alias("table_name"),
                      F.col("object_index").alias("index_name"), "output_columns")


def missing_index_advice(plans: DataFrame, indexes: DataFrame) -> DataFrame:
    """Missing-index suggestions ranked by score = statement cost x impact / 100 x (seeks + scans),
    with a CREATE INDEX statement for each.

    Each use of a cached plan is one seek or scan the suggested index would have served, so the
    plan's use count stands for seeks + scans. ``existing_indexes`` counts the indexes the table
    already has in the latest index sample (NULL when the table is not sampled). Suggestions with
    score 0 are dropped.
    """
    from fleetwatch.reports.indexes import latest_indexes

    p = _plans_with_xml(plans)
    mi = plan_missing_index_rows(p).join(p.select("server_name", "plan_handle", "usecounts"),
                                         ["server_name", "plan_handle"])
    have = (latest_indexes(indexes).where(F.col("index_id") > 0)
            .groupBy("server_name", F.concat(F.lit("["), F.col("schema_name"), F.lit("]")).alias("schema_name"),
                     F.concat(F.lit("["), F.col("table_name"), F.lit("]")).alias("table_name"))
            .agg(F.count("*").alias("existing_indexes")))
    j = mi.join(have, ["server_name", "schema_name", "table_name"], "left")
    score = F.col("statement_cost") * F.col("impact") / 100 * F.col("usecounts")
    keys = F.concat_ws(", ", "equality_columns", "inequality_columns")
    name = F.concat(F.lit("IX_"), F.regexp_replace(F.col("table_name"), r"[\[\]]", ""), F.lit("_"),
                    F.substring(F.sha2(F.concat_ws("|", "plan_handle", keys, "included_columns"), 256), 1, 8))
    create = F.concat(F.lit("CREATE INDEX ["), name, F.lit("] ON "), F.col("database_name"), F.lit("."),
                      F.col("schema_name"), F.lit("."), F.col("table_name"), F.lit(" ("), keys, F.lit(")"),
                      F.when(F.col("included_columns").isNotNull(),
                             F.concat(F.lit(" INCLUDE ("), F.col("included_columns"), F.lit(")"))).otherwise(F.lit("")))
    return (j.withColumn("score", score).where(F.col("score") > 0)
            .select("server_name", "plan_handle", "database_name", "schema_name", "table_name", "equality_columns",
                    "inequality_columns", "included_columns", "statement_cost", "impact",
                    F.col("usecounts").alias("seeks_scans"), "existing_indexes", "score",
                    create.alias("create_statement")))


def run_parallel_plans(spark: SparkSession, tables: str) -> DataFrame:
    return parallel_plans(read_table(spark, tables, "plan_cache"))


def run_scan_plans(spark: SparkSession, tables: str) -> DataFrame:
    return scan_plans(read_table(spark, tables, "plan_cache"), read_table(spark, tables, "query_stat_snapshots"))


def run_missing_index_plans(spark: SparkSession, tables: str) -> DataFrame:
    return missing_index_plans(read_table(spark, tables, "plan_cache"))


def run_implicit_conversions(spark: SparkSession, tables: str) -> DataFrame:
    return implicit_conversions(read_table(spark, tables, "plan_cache"))


def run_plan_operators(spark: SparkSession, tables: str) -> DataFrame:
    return plan_operators(read_table(spark, tables, "plan_cache"))


def run_key_lookups(spark: SparkSession, tables: str) -> DataFrame:
    return key_lookups(read_table(spark, tables, "plan_cache"))
