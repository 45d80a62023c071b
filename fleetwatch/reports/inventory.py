"""Fleet-wide database inventory from per-server catalog exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.sources.tables import read_fleet, table_path


def fleet_database_inventory(databases: DataFrame, servers: DataFrame) -> DataFrame:
    """One row per catalog database tagged with its server's environment, version and edition;
    databases of unknown servers keep NULLs, servers without databases do not appear."""
    srv = servers.dropDuplicates(["server_name"]).select(
        "server_name", F.lower(F.trim("environment")).alias("environment"),
        F.trim("product_version").alias("product_version"), "edition")
    cat = databases.dropDuplicates(["server_name", "database_id"])
    return cat.join(srv, "server_name", "left").select(
        "server_name", "database_id", "name", "state_desc", "recovery_model_desc", "environment",
        "product_version", "edition", F.col("database_id").between(1, 4).alias("is_system"))


def run_fleet_database_inventory(spark: SparkSession, tables: str, *more: str) -> DataFrame:
    """The inventory over the exports in the folder ``tables`` and in any further ones, one for each collector."""
    catalogs, servers = (read_fleet(spark, [table_path(base, t) for base in (tables, *more)], t) for t in ("db_catalog", "fleet_servers"))
    return fleet_database_inventory(catalogs, servers)
