"""Error-log reports: recovery progress, active cluster node history and term search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.numeric import rounded_ratio
from fleetwatch.functions.text import contains_ci
from fleetwatch.operators.ranking import top_k
from fleetwatch.sources.tables import read_table


def recovery_progress(log: DataFrame, k: int = 5, database: str | None = None) -> DataFrame:
    """Per server, the ``k`` newest database-recovery progress lines with percent complete and
    minutes remaining (lines that do not match the message pattern keep NULLs)."""
    lines = log.where(contains_ci("text", "Recovery of database"))
    lines = lines.withColumn("database_name",
                             F.when(F.col("text").rlike("'[^']*'"), F.regexp_extract("text", "'([^']*)'", 1)))
    if database is not None:
        lines = lines.where(F.lower("database_name") == database.lower())
    newest = top_k(lines, ["server_name"], [F.col("log_date").desc(), F.col("text")], k)
    pct = r"\) is (.*?) complete \("
    secs = r"approximately ([0-9]+) seconds remain"
    return newest.select(
        "server_name", "log_date", "database_name",
        F.when(F.col("text").rlike(pct), F.regexp_extract("text", pct, 1)).alias("percent_complete"),
        rounded_ratio(F.when(F.col("text").rlike(secs), F.regexp_extract("text", secs, 1).cast("long")),
                      F.lit(60), 6, 18).alias("minutes_remaining"),
        "text")


def active_node_history(log: DataFrame) -> DataFrame:
    """Log lines naming the cluster node that runs the server, with the node name."""
    node = r"server is [^']*'([^']*)'"
    lines = log.where(F.col("text").contains("NETBIOS"))
    return lines.select("server_name", "log_date",
                        F.when(F.col("text").rlike(node), F.regexp_extract("text", node, 1)).alias("node_name"),
                        "text")


def log_search(log: DataFrame, include: Sequence[str] = ("login failed",), exclude: Sequence[str] = ()) -> DataFrame:
    """Lines containing every ``include`` term and no ``exclude`` term, ignoring case; terms are
    literal substrings."""
    cond = F.lit(True)
    for t in include:
        cond = cond & contains_ci("text", t)
    for t in exclude:
        cond = cond & ~contains_ci("text", t)
    return log.where(cond).select("server_name", "log_date", "process_info", "text", "log_file")


def failed_login_sources(log: DataFrame) -> DataFrame:
    """Failed logins per server, login and client address, from 'Login failed for user ...' lines:
    number of failures, first and last time and the distinct reasons given, to spot password
    spraying and misconfigured services."""
    pattern = r"Login failed for user '([^']*)'\.(?:\s*Reason:\s*(.*?)\.?)?\s*(?:\[CLIENT:\s*([^\]]*)\])?\s*$"
    t = F.trim(F.col("text"))
    lines = log.where(t.rlike(pattern)).select(
        "server_name", "log_date", F.regexp_extract(t, pattern, 1).alias("login_name"),
        F.regexp_extract(t, pattern, 2).alias("_reason"), F.regexp_extract(t, pattern, 3).alias("_client"))
    lines = lines.select("server_name", "log_date", "login_name",
                         F.when(F.col("_reason") != "", F.col("_reason")).alias("reason"),
                         F.when(F.col("_client") != "", F.col("_client")).alias("client_address"))
    return lines.groupBy("server_name", "login_name", "client_address").agg(
        F.count("*").alias("failures"), F.min("log_date").alias("first_seen"), F.max("log_date").alias("last_seen"),
        F.array_join(F.sort_array(F.collect_set("reason")), "; ").alias("reasons"))


def run_failed_login_sources(spark: SparkSession, tables: str) -> DataFrame:
    return failed_login_sources(read_table(spark, tables, "error_log_lines"))


def run_recovery_progress(spark: SparkSession, tables: str) -> DataFrame:
    return recovery_progress(read_table(spark, tables, "error_log_lines"))


def run_active_node_history(spark: SparkSession, tables: str) -> DataFrame:
    return active_node_history(read_table(spark, tables, "error_log_lines"))


def run_log_search(spark: SparkSession, tables: str) -> DataFrame:
    return log_search(read_table(spark, tables, "error_log_lines"))
