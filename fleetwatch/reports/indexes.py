"""Index and table reports from index snapshots: usage, definitions, workload mix, statistics
staleness, table space, activity between samples, and compression advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.functions.codes import classify
from fleetwatch.functions.numeric import rounded_ratio, safe_ratio
from fleetwatch.functions.time import boundaries_crossed, ntz
from fleetwatch.operators.snapshots import latest_snapshot, per_item_delta
from fleetwatch.reports import DEFAULT_AS_OF
from fleetwatch.sources.tables import read_table

INDEX_KEY = ["server_name", "database_id", "object_id", "index_id"]


def latest_indexes(indexes: DataFrame) -> DataFrame:
    """Each server's latest index sample, one row per index or heap."""
    return latest_snapshot(indexes).dropDuplicates([*INDEX_KEY, "collected_at"])


def index_usage(indexes: DataFrame) -> DataFrame:
    """Per index: seeks, scans, lookups and updates since the counters started, reads per write."""
    s = latest_indexes(indexes)
    reads = F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")
    return s.select(*INDEX_KEY, "schema_name", "table_name", "index_name", "user_seeks", "user_scans",
                    "user_lookups", "user_updates", reads.alias("total_reads"),
                    safe_ratio(reads, "user_updates").alias("reads_per_write"))


def index_definitions(indexes: DataFrame) -> DataFrame:
    """Per index (not heaps): ordered key and included column lists and indexes on its table."""
    s = latest_indexes(indexes).where(F.col("index_id") > 0)
    per_table = Window.partitionBy("server_name", "database_id", "object_id")
    return s.select(*INDEX_KEY, "schema_name", "table_name", "index_name", "type_desc", "is_unique",
                    F.array_join("key_columns", ", ").alias("key_list"),
                    F.coalesce(F.array_join("included_columns", ", "), F.lit("")).alias("included_list"),
                    F.count("*").over(per_table).cast("int").alias("indexes_on_table"))


def _ops(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def index_workload_mix(indexes: DataFrame) -> DataFrame:
    """Per index: the percentage of operations that are updates and range scans."""
    s = latest_indexes(indexes)
    ops = (_ops("range_scan_count") + _ops("singleton_lookup_count") + _ops("leaf_insert_count")
           + _ops("leaf_update_count") + _ops("leaf_delete_count"))
    s = s.withColumn("ops", ops).where(F.col("ops") != 0)
    return s.select(*INDEX_KEY, "table_name", "index_name", "ops",
                    (F.lit(100.0) * _ops("leaf_update_count") / F.col("ops")).alias("update_pct"),
                    (F.lit(100.0) * _ops("range_scan_count") / F.col("ops")).alias("scan_pct"))


def stale_statistics(indexes: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per index statistic: age in days, share of rows modified and the refresh threshold
    (500 rows under 500 rows, else 20% + 500)."""
    s = latest_indexes(indexes)
    refresh = F.when(F.col("row_count") < 500, F.lit(500.0)).otherwise(F.col("row_count") * 0.20 + 500)
    return s.select(*INDEX_KEY, "table_name", "row_count", "modification_counter", "stats_last_updated",
                    boundaries_crossed("DAY", "stats_last_updated", ntz(as_of)).cast("int").alias("age_days"),
                    safe_ratio(F.col("modification_counter") * 100, "row_count").alias("pct_modified"),
                    refresh.cast("double").alias("refresh_at"),
                    (F.col("modification_counter") >= refresh).alias("needs_refresh"))


def table_space(indexes: DataFrame) -> DataFrame:
    """Per table: base row count (heap or clustered index, counted once) and total, used and
    unused megabytes over all its indexes. Names come from the lowest index id of the table."""
    s = latest_indexes(indexes)
    keys = ["server_name", "database_id", "object_id"]
    agg = s.groupBy(*keys).agg(
        F.min(F.struct("index_id", "schema_name", "table_name")).alias("_first"),
        F.min(F.when(F.col("index_id") <= 1, F.struct("index_id", "row_count"))).alias("_base"),
        F.count("*").cast("int").alias("index_count"),
        F.sum("total_pages").alias("_total"), F.sum("used_pages").alias("_used"))
    total = rounded_ratio(F.col("_total") * 8, F.lit(1024), 2, 20)
    used = rounded_ratio(F.col("_used") * 8, F.lit(1024), 2, 20)
    return agg.select(*keys, F.col("_first.schema_name").alias("schema_name"),
                      F.col("_first.table_name").alias("table_name"), F.col("_base.row_count").alias("row_count"),
                      "index_count", total.alias("total_mb"), used.alias("used_mb"),
                      (total - used).cast("decimal(20,2)").alias("unused_mb"))


def index_activity_deltas(indexes: DataFrame) -> DataFrame:
    """Per index, seeks, scans, lookups and updates between consecutive samples of the index."""
    counters = ["user_seeks", "user_scans", "user_lookups", "user_updates"]
    d = per_item_delta(indexes, counters, INDEX_KEY)
    return d.select(*INDEX_KEY, "interval_start", "interval_end",
                    F.col("user_seeks_delta").alias("seeks"), F.col("user_scans_delta").alias("scans"),
                    F.col("user_lookups_delta").alias("lookups"), F.col("user_updates_delta").alias("updates"),
                    "was_reset")


def compression_savings(objects: DataFrame) -> DataFrame:
    """Per index, the percentage that row and page compression would save by the server's own estimates:
    negative if the index would grow, NULL where there is no estimate."""
    each = objects.select(*INDEX_KEY[:3], F.explode("compression_estimates").alias("e")).select(*INDEX_KEY[:3], "e.*")
    # kept to 4 decimals so that rule boundaries are not decided by binary noise
    saving = F.round(100.0 * (1 - F.col("sample_requested_kb") / F.col("sample_current_kb")), 4)
    saving = F.when(F.col("sample_current_kb") > 0, saving)
    return each.groupBy(*INDEX_KEY).agg(F.max(F.when(F.col("mode") == "ROW", saving)).alias("row_saving_pct"),
                                        F.max(F.when(F.col("mode") == "PAGE", saving)).alias("page_saving_pct"))


def compression_advice(indexes: DataFrame, objects: DataFrame, min_pages: int = 100, scan_pct_min: float = 75.0) -> DataFrame:
    """Per index of at least ``min_pages`` used pages with more than ``scan_pct_min`` percent range scans: what
    row and page compression would save, and which to apply.

    Rules (first match wins): neither saves anything -> NONE; only one kind does -> that kind; no updates ->
    PAGE; updates >= 20% of operations -> ROW; page saving less than 10 points above row saving -> ROW;
    otherwise PAGE. A missing estimate counts as no saving."""
    mix = index_workload_mix(indexes).select(*INDEX_KEY, "ops", "update_pct", "scan_pct")
    s = latest_indexes(indexes).join(mix, INDEX_KEY, "inner")
    s = s.where((F.col("used_pages") >= min_pages) & (F.col("scan_pct") > scan_pct_min))
    s = s.join(compression_savings(objects), INDEX_KEY, "left")
    row_gain, page_gain = (F.coalesce(F.col(c) > 0, F.lit(False)) for c in ("row_saving_pct", "page_saving_pct"))
    advice = classify([
        (~row_gain & ~page_gain, F.lit("NONE")),
        (~row_gain, F.lit("PAGE")),
        (~page_gain, F.lit("ROW")),
        (F.col("update_pct") == 0, F.lit("PAGE")),
        (F.col("update_pct") >= 20, F.lit("ROW")),
        (F.col("page_saving_pct") - F.col("row_saving_pct") < 10, F.lit("ROW")),
    ], F.lit("PAGE"))
    size_mb = F.col("used_pages") * 8 / 1024.0
    return s.select(*INDEX_KEY, "table_name", "index_name", "data_compression", "used_pages",
                    size_mb.alias("size_mb"), "row_saving_pct", "page_saving_pct",
                    (size_mb * F.col("row_saving_pct") / 100).alias("row_saving_mb"),
                    (size_mb * F.col("page_saving_pct") / 100).alias("page_saving_mb"), "update_pct", "scan_pct",
                    advice.alias("advice"))


def data_dictionary(objects: DataFrame, indexes: DataFrame, databases: DataFrame) -> DataFrame:
    """Every column of every user table and view: type, length, nullability, description, its part in the
    table's keys and indexes (latest index sample), the table's description and whether it has a full-text
    index. Blank descriptions are NULL; objects delivered with the server are left out."""
    table = INDEX_KEY[:3]
    text = lambda c: F.when(F.trim(c) != "", F.trim(c))
    known = objects.where(~F.coalesce("is_ms_shipped", F.lit(False))).dropDuplicates(table)
    cols = known.select(*table, "schema_name", "object_name", "type_desc", text(F.col("description")).alias("object_description"),
                        F.col("fulltext_catalog").isNotNull().alias("is_fulltext_indexed"), F.explode("column_catalog").alias("c"))
    cols = cols.select("*", "c.column_id", "c.column_name", "c.data_type", "c.max_length", "c.is_nullable",
                       text(F.col("c.description")).alias("description")).drop("c")
    s = latest_indexes(indexes).where(F.col("index_id") > 0)
    used = s.select(*table, "type_desc", "is_unique", F.posexplode("key_columns").alias("_pos", "column_name"), F.lit(True).alias("_key"))
    used = used.unionByName(s.select(*table, "type_desc", "is_unique", F.lit(None).cast("int").alias("_pos"),
                                     F.explode("included_columns").alias("column_name"), F.lit(False).alias("_key")))
    clustered = F.col("_key") & (F.col("type_desc") == "CLUSTERED")
    part = used.groupBy(*table, "column_name").agg(
        F.min(F.when(clustered, F.col("_pos") + 1)).alias("clustered_key_ordinal"), F.max(F.col("_key") & F.col("is_unique")).alias("_unique"),
        F.count_if(F.col("_key")).alias("_keys"), F.count_if(~F.col("_key")).alias("_included"))
    names = databases.groupBy(*table[:2]).agg(F.max("name").alias("database_name"))
    zero = F.lit(0)
    return (cols.join(part, [*table, "column_name"], "left").join(names, table[:2], "left")
            .select(*table, "database_name", "schema_name", "object_name", "type_desc", "column_id", "column_name", "data_type",
                    "max_length", "is_nullable", F.col("clustered_key_ordinal").cast("int"),
                    F.coalesce("_unique", F.lit(False)).alias("in_unique_key"), F.coalesce("_keys", zero).alias("key_of_indexes"),
                    F.coalesce("_included", zero).alias("included_in_indexes"), "description", "object_description", "is_fulltext_indexed"))


def run_compression_advice(spark: SparkSession, tables: str) -> DataFrame:
    return compression_advice(read_table(spark, tables, "index_snapshots"), read_table(spark, tables, "object_catalog"))


def run_data_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    return data_dictionary(*[read_table(spark, tables, t) for t in ("object_catalog", "index_snapshots", "db_catalog")])


def unused_indexes(indexes: DataFrame) -> DataFrame:
    """Nonclustered indexes of each server's latest sample that were maintained but never read:
    no seeks, scans or lookups while updates kept them current; candidates to drop."""
    s = latest_indexes(indexes).where((F.col("index_id") > 1) & (F.col("type_desc") == "NONCLUSTERED"))
    reads = F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")
    return s.where((reads == 0) & (F.col("user_updates") > 0)).select(
        *INDEX_KEY, "schema_name", "table_name", "index_name", "user_updates", "used_pages",
        (F.col("used_pages") * 8 / 1024.0).alias("used_mb"))


def duplicate_indexes(indexes: DataFrame) -> DataFrame:
    """Indexes of one table (latest sample) with the same ordered key columns: each group of two or
    more, with the index names (sorted) and how many of them are unique."""
    s = latest_indexes(indexes).where(F.col("index_id") > 0)
    keys = ["server_name", "database_id", "object_id"]
    g = s.groupBy(*keys, F.array_join("key_columns", ", ").alias("key_list")).agg(
        F.min("table_name").alias("_t"), F.count("*").alias("indexes"),
        F.array_join(F.sort_array(F.collect_list("index_name")), ", ").alias("index_names"),
        F.count_if("is_unique").alias("unique_indexes"), F.sum("used_pages").alias("used_pages"))
    return g.where(F.col("indexes") > 1).select(*keys, F.col("_t").alias("table_name"), "key_list", "indexes",
                                                "index_names", "unique_indexes", "used_pages")


def run_unused_indexes(spark: SparkSession, tables: str) -> DataFrame:
    return unused_indexes(read_table(spark, tables, "index_snapshots"))


def run_duplicate_indexes(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_indexes(read_table(spark, tables, "index_snapshots"))


def run_index_usage(spark: SparkSession, tables: str) -> DataFrame:
    return index_usage(read_table(spark, tables, "index_snapshots"))


def run_index_definitions(spark: SparkSession, tables: str) -> DataFrame:
    return index_definitions(read_table(spark, tables, "index_snapshots"))


def run_index_workload_mix(spark: SparkSession, tables: str) -> DataFrame:
    return index_workload_mix(read_table(spark, tables, "index_snapshots"))


def run_stale_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return stale_statistics(read_table(spark, tables, "index_snapshots"))


def run_table_space(spark: SparkSession, tables: str) -> DataFrame:
    return table_space(read_table(spark, tables, "index_snapshots"))


def run_index_activity_deltas(spark: SparkSession, tables: str) -> DataFrame:
    return index_activity_deltas(read_table(spark, tables, "index_snapshots"))
