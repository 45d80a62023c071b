"""Reports over single database pages: what the buffer pool caches and where pages split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators.nested import elements, newest_elements, valid_at
from fleetwatch.sources.tables import read_table

DATABASE = ["server_name", "database_id"]
PAGES_PER_MB = 128
# The hidden database that holds the system objects; catalogs don't list it.
RESOURCE_DATABASE = 32767


def buffer_pool_usage(reports: DataFrame, databases: DataFrame) -> DataFrame:
    """Distinct pages and megabytes that each database has in its server's buffer pool, how much of that is
    modified, and its share of the pool in percent (the shares of a server add up to 100).

    Pages are counted exactly with bitmaps: each partition marks the pages it sees in one bit each, and the
    bitmaps of a file's 32,768-page ranges are merged. A page reported twice counts once, and only bitmaps
    are shuffled, however many pages there are."""
    filled = reports.where(F.size("buffer_pages") > 0)
    last = filled.groupBy("server_name").agg(F.max("report_time").alias("report_time"))
    pages = filled.join(last, ["server_name", "report_time"], "left_semi").select(
        "server_name", "report_time", F.explode("buffer_pages").alias("p")).select("server_name", "report_time", "p.*")
    number = F.col("page_id") + 1  # bit positions count from 1
    bit = F.bitmap_bit_position(number)
    ranges = pages.groupBy(*DATABASE, "report_time", "file_id", F.bitmap_bucket_number(number).alias("_range")).agg(
        F.bitmap_construct_agg(bit).alias("_all"),
        F.bitmap_construct_agg(F.when(F.col("is_modified"), bit)).alias("_modified"))
    per = ranges.groupBy(*DATABASE, "report_time").agg(
        F.sum(F.bitmap_count("_all")).alias("pages"), F.sum(F.bitmap_count("_modified")).alias("modified_pages"))
    pool = per.groupBy("server_name").agg(F.sum("pages").alias("_pool"))
    names = databases.groupBy(*DATABASE).agg(F.max("name").alias("_name"))
    return per.join(pool, "server_name").join(names, DATABASE, "left").select(
        "server_name", "report_time", "database_id",
        F.when(F.col("database_id") == RESOURCE_DATABASE, "resource database").otherwise(F.col("_name")).alias("database_name"),
        "pages", (F.col("pages") / PAGES_PER_MB).alias("size_mb"), (F.col("modified_pages") / PAGES_PER_MB).alias("modified_mb"),
        (F.col("pages") * 100.0 / F.col("_pool")).alias("percent_of_pool"))


def page_split_objects(reports: DataFrame, objects: DataFrame, indexes: DataFrame, databases: DataFrame) -> DataFrame:
    """How often pages of each table and index split, and how many different pages.

    A split belongs to the index that owned the page when it happened, by the newest page map taken until
    then (or the first one after it). Splits of pages that no map knows are counted per database, with
    NULL as their object. An event exported twice counts once."""
    # an event can be in two reports, so the report's time is no part of it
    splits = elements(reports, "page_splits", ["server_name"])
    owners = elements(reports, "page_map")
    owned = valid_at(splits, owners, [*DATABASE, "file_id", "page_id"], "event_time", "report_time", ["object_id", "index_id"])
    index = [*DATABASE, "object_id", "index_id"]
    counts = owned.groupBy(*index).agg(
        F.count("*").alias("splits"), F.count_distinct("file_id", "page_id").alias("pages"),
        F.min("event_time").alias("first_split"), F.max("event_time").alias("last_split"))
    tables = objects.groupBy(*index[:3]).agg(F.max("schema_name").alias("schema_name"), F.max("object_name").alias("object_name"))
    index_names = indexes.groupBy(*index).agg(F.max_by("index_name", "collected_at").alias("index_name"))
    names = databases.groupBy(*DATABASE).agg(F.max("name").alias("database_name"))
    return (counts.join(tables, index[:3], "left").join(index_names, index, "left").join(names, DATABASE, "left")
            .select(*DATABASE, "database_name", "object_id", "schema_name", "object_name", "index_id", "index_name", "splits",
                    "pages", "first_split", "last_split"))


def file_space(reports: DataFrame, databases: DataFrame) -> DataFrame:
    """Allocated, used and free megabytes of each database file, with the percentage that is free and, for
    logs, used. Files whose use is unknown have NULLs there."""
    files = newest_elements(reports, "database_files")
    names = databases.groupBy(*DATABASE).agg(F.max("name").alias("database_name"))
    size, used = F.col("size_pages"), F.col("used_pages")
    percent = lambda part: F.when(size > 0, part * 100.0 / size)
    return files.join(names, DATABASE, "left").select(
        "server_name", "report_time", "database_id", "database_name", "file_id", "file_type", "filegroup_name", "logical_name",
        "physical_name", (size / PAGES_PER_MB).alias("size_mb"), (used / PAGES_PER_MB).alias("used_mb"),
        ((size - used) / PAGES_PER_MB).alias("free_mb"), percent(size - used).alias("percent_free"),
        F.when(F.col("file_type") == "LOG", percent(used)).alias("log_used_percent"))


def run_buffer_pool_usage(spark: SparkSession, tables: str) -> DataFrame:
    return buffer_pool_usage(read_table(spark, tables, "server_reports"), read_table(spark, tables, "db_catalog"))


def run_page_split_objects(spark: SparkSession, tables: str) -> DataFrame:
    return page_split_objects(*[read_table(spark, tables, t) for t in ("server_reports", "object_catalog", "index_snapshots", "db_catalog")])


def run_file_space(spark: SparkSession, tables: str) -> DataFrame:
    return file_space(read_table(spark, tables, "server_reports"), read_table(spark, tables, "db_catalog"))
