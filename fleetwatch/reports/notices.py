"""Whether people hear of trouble: mail that was not sent and health checks that alert nobody."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.functions.time import ntz
from fleetwatch.operators.nested import elements, newest_elements
from fleetwatch.sources.tables import read_table


def failed_mail(reports: DataFrame, since: str | None = None) -> DataFrame:
    """Mail items that failed to send (requested at ``since`` or later, if given), with recipients, subject, times
    and the errors logged for them, in order, one per line; NULL if none was logged."""
    items = elements(reports, "mail_items", ["server_name"]).where(F.col("sent_status") == "failed")
    if since is not None:
        items = items.where(F.col("send_request_date") >= ntz(since))
    log = elements(reports, "mail_log", ["server_name"]).where(F.col("mailitem_id").isNotNull())
    lines = log.groupBy("server_name", "mailitem_id").agg(
        F.sort_array(F.collect_list(F.struct("log_date", "log_id", "description"))).alias("_lines"))
    return items.join(lines, ["server_name", "mailitem_id"], "left").select(
        "server_name", "mailitem_id", "recipients", "subject", "send_request_date", "last_mod_date",
        F.array_join("_lines.description", "\n").alias("errors"))


def unrouted_checks(checks: DataFrame, routes: DataFrame) -> DataFrame:
    """Enabled health checks without a route, so that nobody is alerted however badly they fail. The last columns
    say how to route them: at most 60 alerts an hour, and every failure for checks of backups."""
    lost = checks.where("check_enabled").join(routes.select("server_name", "check_id").distinct(), ["server_name", "check_id"], "left_anti")
    return lost.select("server_name", "check_id", "check_name", "base_object_type", "threshold_warning", "threshold_critical",
                       F.col("check_name").ilike("%backup%").alias("suggested_every_failure"), F.lit(60).alias("suggested_hourly_limit"))


def run_failed_mail(spark: SparkSession, tables: str) -> DataFrame:
    return failed_mail(read_table(spark, tables, "server_reports"))


def run_unrouted_checks(spark: SparkSession, tables: str) -> DataFrame:
    reports = read_table(spark, tables, "server_reports")
    return unrouted_checks(newest_elements(reports, "health_checks"), newest_elements(reports, "check_routes"))
