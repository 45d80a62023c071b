"""Which indexes to create: missing-index suggestions merged and checked against what exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.reports.indexes import latest_indexes
from fleetwatch.sources.tables import read_table

TABLE = ["server_name", "database_id", "object_id"]


def _bare(columns: str | Column) -> Column:
    """Column names without their outer brackets; NULL is an empty list."""
    names = F.coalesce(columns, F.array().cast("array<string>"))
    return F.transform(names, lambda c: F.regexp_replace(c, r"^\[|\]$", ""))


def _begins(long: Column, short: Column) -> Column:
    return F.slice(long, 1, F.size(short)) == short


def merged_suggestions(objects: DataFrame) -> DataFrame:
    """One row per index worth creating: suggestions whose key is the beginning of a longer one are served by
    that longer one. Columns: the table, key_columns, included_columns (of all merged suggestions, without
    key columns), equality_columns (how many key columns are compared for equality by the suggestion that gave
    the key), suggestions, and their summed score = cost x impact / 100 x (seeks + scans).

    All suggestions for a table are in its own row, so they are merged there without a shuffle. Suggestions
    without a score or without key columns are left out."""
    known = objects.where(F.size("missing_index_stats") > 0).dropDuplicates(TABLE)
    scored = F.transform("missing_index_stats", lambda s: F.struct(
        F.concat(_bare(s["equality_columns"]), _bare(s["inequality_columns"])).alias("key"),
        F.size(_bare(s["equality_columns"])).alias("equal"), _bare(s["included_columns"]).alias("included"),
        (s["avg_total_user_cost"] * (s["avg_user_impact"] / 100.0) * (s["user_seeks"] + s["user_scans"])).alias("score")))
    used = known.select(*TABLE, "schema_name", "object_name", F.filter(scored, lambda s: (s["score"] > 0) & (F.size(s["key"]) > 0)).alias("s"))
    final = F.filter("keys", lambda k: ~F.exists("keys", lambda other: (F.size(other) > F.size(k)) & _begins(other, k)))
    used = used.withColumn("keys", F.array_distinct("s.key")).withColumn("keys", final)
    joined = F.transform("s", lambda s: F.struct(
        F.array_min(F.filter("keys", lambda k: _begins(k, s["key"]))).alias("key_columns"), s["key"].alias("own"), s["equal"].alias("equal"),
        s["included"].alias("included"), s["score"].alias("score")))
    each = used.select(*TABLE, "schema_name", "object_name", F.explode(joined).alias("s")).select(*TABLE, "schema_name", "object_name", "s.*")
    groups = each.groupBy(*TABLE, "schema_name", "object_name", "key_columns").agg(
        F.count("*").alias("suggestions"), F.sum("score").alias("score"), F.flatten(F.collect_set("included")).alias("_included"),
        F.max(F.when(F.col("own") == F.col("key_columns"), F.col("equal"))).alias("equality_columns"))
    return groups.withColumn("included_columns", F.array_sort(F.array_except("_included", "key_columns"))).drop("_included")


def missing_index_advice(objects: DataFrame, databases: DataFrame) -> DataFrame:
    """Missing indexes of each server, best first, each with the statement that creates it. Overlapping
    suggestions are merged into one index (see ``merged_suggestions``)."""
    names = databases.groupBy("server_name", "database_id").agg(F.max("name").alias("database_name"))
    m = merged_suggestions(objects).join(names, ["server_name", "database_id"], "left")
    quoted = lambda c: F.concat(F.lit("["), F.replace(c, F.lit("]"), F.lit("]]")), F.lit("]"))
    listed = lambda c: F.array_join(F.transform(c, quoted), ", ")
    name = F.concat_ws("_", F.lit("IX"), "object_name", F.array_join("key_columns", "_"))
    # names have at most 128 characters; a digest keeps cut ones apart
    name = F.when(F.char_length(name) > 128, F.concat(F.substring(name, 1, 119), F.lit("_"), F.substring(F.sha2(name, 256), 1, 8))).otherwise(name)
    include = F.when(F.size("included_columns") > 0, F.concat(F.lit(" INCLUDE ("), listed("included_columns"), F.lit(")"))).otherwise("")
    target = F.concat_ws(".", quoted(F.col("database_name")), quoted(F.col("schema_name")), quoted(F.col("object_name")))
    statement = F.concat(F.lit("CREATE INDEX "), quoted(name), F.lit(" ON "), target, F.lit(" ("), listed("key_columns"), F.lit(")"), include)
    rank = F.row_number().over(Window.partitionBy("server_name").orderBy(F.col("score").desc(), "database_id", "object_id", "key_columns"))
    return m.select(*TABLE, "database_name", "schema_name", "object_name", "key_columns", "equality_columns", "included_columns",
                    "suggestions", "score", rank.alias("advice_rank"), statement.alias("create_statement"))


def index_build_plan(objects: DataFrame, indexes: DataFrame) -> DataFrame:
    """The merged suggestions that no existing index serves, ranked per server. An index serves one if its key
    begins with the suggested key and it is clustered or holds all the included columns."""
    m = merged_suggestions(objects)
    have = latest_indexes(indexes).where(F.col("index_id") > 0).select(
        *TABLE, F.col("key_columns").alias("_key"), (F.col("index_id") == 1).alias("_clustered"),
        F.concat(F.coalesce("key_columns", F.array()), F.coalesce("included_columns", F.array())).alias("_holds"))
    holds_all = F.size(F.array_except("included_columns", "_holds")) == 0
    served = (_begins(F.col("_key"), F.col("key_columns"))) & (F.col("_clustered") | holds_all)
    same = [m[c] == have[c] for c in TABLE]
    rest = m.join(have, [*same, served], "left_anti")
    rank = F.row_number().over(Window.partitionBy("server_name").orderBy(F.col("score").desc(), "database_id", "object_id", "key_columns"))
    return rest.select(*TABLE, "key_columns", "included_columns", "suggestions", "score", rank.alias("plan_rank"))


def hash_bucket_health(objects: DataFrame, databases: DataFrame) -> DataFrame:
    """Bucket counts and chain lengths of in-memory hash indexes. ``finding`` says what is wrong with the number
    of buckets: under 10 percent of them empty (too few), or chains of more than 10 rows although there are
    empty ones (many rows with equal keys); NULL if nothing."""
    names = databases.groupBy("server_name", "database_id").agg(F.max("name").alias("database_name"))
    each = objects.select(*TABLE, "schema_name", "object_name", F.explode("hash_index_stats").alias("h")).select(
        *TABLE, "schema_name", "object_name", "h.*").distinct()
    empty = F.when(F.col("total_bucket_count") > 0, F.floor(F.col("empty_bucket_count") * 100 / F.col("total_bucket_count")))
    finding = F.when(F.col("empty_percent") < 10, "too few buckets").when(F.col("avg_chain_length") > 10, "many rows with equal keys")
    return each.join(names, ["server_name", "database_id"], "left").withColumn("empty_percent", empty).select(
        *TABLE, "database_name", "schema_name", "object_name", "index_id", "index_name", "total_bucket_count", "empty_bucket_count",
        "empty_percent", "avg_chain_length", "max_chain_length", finding.alias("finding"))


def untrusted_constraints(objects: DataFrame, databases: DataFrame) -> DataFrame:
    """Foreign keys and checks that are disabled or that the server does not trust, because rows were not checked
    when they were switched on, with the statement that checks all rows. Constraints that replication may
    bypass can't be trusted and are left out."""
    names = databases.groupBy("server_name", "database_id").agg(F.max("name").alias("database_name"))
    each = objects.select(*TABLE, "schema_name", "object_name", F.explode("constraint_catalog").alias("c")).select(
        *TABLE, "schema_name", "object_name", "c.*").distinct()
    bad = each.where((F.col("is_disabled") | F.col("is_not_trusted")) & ~F.col("is_not_for_replication"))
    statement = F.concat(F.lit("ALTER TABLE ["), "schema_name", F.lit("].["), "object_name", F.lit("] WITH CHECK CHECK CONSTRAINT ["),
                         "constraint_name", F.lit("]"))
    return bad.join(names, ["server_name", "database_id"], "left").select(
        *TABLE, "database_name", "schema_name", "object_name", "constraint_name", "kind", "is_disabled", "is_not_trusted",
        statement.alias("check_statement"))


def run_missing_index_advice(spark: SparkSession, tables: str) -> DataFrame:
    return missing_index_advice(read_table(spark, tables, "object_catalog"), read_table(spark, tables, "db_catalog"))


def run_index_build_plan(spark: SparkSession, tables: str) -> DataFrame:
    return index_build_plan(read_table(spark, tables, "object_catalog"), read_table(spark, tables, "index_snapshots"))


def run_hash_bucket_health(spark: SparkSession, tables: str) -> DataFrame:
    return hash_bucket_health(read_table(spark, tables, "object_catalog"), read_table(spark, tables, "db_catalog"))


def run_untrusted_constraints(spark: SparkSession, tables: str) -> DataFrame:
    return untrusted_constraints(read_table(spark, tables, "object_catalog"), read_table(spark, tables, "db_catalog"))
