"""Who may do what: effective permissions, role memberships, logins and users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.functions.text import name_key
from fleetwatch.operators.nested import newest_elements
from fleetwatch.sources.tables import read_table

DATABASE = ["server_name", "database_id"]
# Server roles that exist on every server, besides public, which every login is in.
FIXED_ROLES = ["sysadmin", "securityadmin", "serveradmin", "setupadmin", "processadmin", "diskadmin", "dbcreator", "bulkadmin"]
# Users that every database has and that need no login.
BUILT_IN_USERS = ["dbo", "guest", "sys", "INFORMATION_SCHEMA"]


def role_closure(members: DataFrame) -> DataFrame:
    """All (member_principal_id, role_principal_id) pairs of each database, through nested roles of any
    depth. Each round joins the pairs found so far with themselves, so that paths of twice the length are
    found, until no pair is new; roles that contain each other therefore end too."""
    pair = [*DATABASE, "member_principal_id", "role_principal_id"]
    found = members.select(*pair).distinct().checkpoint()
    known, count = -1, found.count()
    while count > known:
        above = found.select(*DATABASE, F.col("member_principal_id").alias("role_principal_id"),
                             F.col("role_principal_id").alias("_above"))
        further = found.join(above, [*DATABASE, "role_principal_id"]).select(
            *DATABASE, "member_principal_id", F.col("_above").alias("role_principal_id"))
        found = found.unionByName(further).distinct().checkpoint()
        known, count = count, found.count()
    return found.where("member_principal_id <> role_principal_id")


def _named(df: DataFrame, databases: DataFrame) -> DataFrame:
    names = databases.groupBy(*DATABASE).agg(F.max("name").alias("database_name"))
    return df.join(names, DATABASE, "left")


def _grant_targets(grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Grants with the schema, object and column they are about."""
    obj = objects.groupBy(*DATABASE, "object_id").agg(
        F.max("schema_name").alias("_schema"), F.max("object_name").alias("object_name"),
        F.max(F.transform("column_catalog", lambda c: F.struct(c["column_id"], c["column_name"]))).alias("_columns"))
    column = F.get(F.filter("_columns", lambda c: c["column_id"] == F.col("column_id")), 0)["column_name"]
    return (grants.join(obj, [*DATABASE, "object_id"], "left")
            .withColumn("schema_name", F.coalesce("schema_name", "_schema")).withColumn("column_name", column)
            .drop("_schema", "_columns"))


def effective_permissions(principals: DataFrame, members: DataFrame, grants: DataFrame, objects: DataFrame,
                          databases: DataFrame) -> DataFrame:
    """What each database user and role may do: one row per permission and database, schema, object or
    column for which it was granted or denied to the principal, to a role it is in through any number of
    nested roles, or to everyone (``public``).

    A denial wins over every grant at the same place and below it: denied on a database means denied on
    all its schemas, objects and columns. ``state`` is DENY, GRANT or GRANT_WITH_GRANT_OPTION and
    ``decided_at`` the level that settled it. ``granted_through`` names the principals whose entries
    apply. Principals without any entry stay, with NULLs.
    """
    who = principals.select(*DATABASE, "principal_id", F.col("name").alias("principal_name"),
                            F.col("type_desc").alias("principal_type"))
    everyone = who.where(F.lower("principal_name") == "public").select(*DATABASE, F.col("principal_id").alias("role_principal_id"))
    in_public = who.select(*DATABASE, F.col("principal_id").alias("member_principal_id")).join(everyone, DATABASE)
    holds = role_closure(members.select(*DATABASE, "role_principal_id", "member_principal_id").unionByName(
        in_public.select(*DATABASE, "role_principal_id", "member_principal_id")))
    itself = who.select(*DATABASE, F.col("principal_id").alias("member_principal_id"), F.col("principal_id").alias("role_principal_id"))
    holds = holds.unionByName(itself).select(*DATABASE, F.col("member_principal_id").alias("principal_id"),
                                             F.col("role_principal_id").alias("grantee_principal_id"))
    through = who.select(*DATABASE, F.col("principal_id").alias("grantee_principal_id"), F.col("principal_name").alias("_through"))
    target = ["permission_name", "class_desc", "schema_name", "object_id", "object_name", "column_id", "column_name"]
    denied = F.col("state_desc") == "DENY"
    entries = (_grant_targets(grants, objects).join(through, [*DATABASE, "grantee_principal_id"], "left")
               .join(holds, [*DATABASE, "grantee_principal_id"])
               .groupBy(*DATABASE, "principal_id", *target)
               .agg(F.max(denied).alias("_denied"), F.max(F.col("state_desc") == "GRANT_WITH_GRANT_OPTION").alias("_option"),
                    F.sort_array(F.collect_set("_through")).alias("granted_through")))
    level = (F.when(F.col("class_desc") != "OBJECT_OR_COLUMN", F.col("class_desc"))
             .when(F.col("column_id").isNull(), "OBJECT").otherwise("COLUMN"))
    entries = entries.withColumn("level", level)

    def denied_at(name: str, *place: str) -> Column:
        over = Window.partitionBy(*DATABASE, "principal_id", "permission_name", *place)
        return F.max(F.col("_denied") & (F.col("level") == name)).over(over)

    under = {"DATABASE": denied_at("DATABASE"), "SCHEMA": denied_at("SCHEMA", "schema_name"),
             "OBJECT": denied_at("OBJECT", "schema_name", "object_id"), "COLUMN": F.col("_denied") & (F.col("level") == "COLUMN")}
    entries = entries.withColumn("_by", F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in under.items()]))
    state = F.when(F.col("_by").isNotNull(), "DENY").when(F.col("_option"), "GRANT_WITH_GRANT_OPTION").otherwise("GRANT")
    entries = entries.withColumn("state", state).withColumn("decided_at", F.coalesce("_by", "level"))
    return _named(who.join(entries, [*DATABASE, "principal_id"], "left"), databases).select(
        *DATABASE, "database_name", "principal_id", "principal_name", "principal_type", "permission_name", "level",
        "schema_name", "object_name", "column_name", F.when(F.col("permission_name").isNotNull(), F.col("state")).alias("state"),
        "decided_at", "granted_through")


def grant_listing(principals: DataFrame, grants: DataFrame, objects: DataFrame, databases: DataFrame,
                  principal: str = "public") -> DataFrame:
    """Everything granted or denied to the one ``principal`` itself (ignoring case), in every database that
    has it, with the object and who granted it. The right to connect is left out."""
    names = principals.select(*DATABASE, "principal_id", "name")
    grantee = names.where(name_key("name") == principal.lower()).select(
        *DATABASE, F.col("principal_id").alias("grantee_principal_id"), F.col("name").alias("principal_name"))
    grantor = names.select(*DATABASE, F.col("principal_id").alias("grantor_principal_id"), F.col("name").alias("grantor_name"))
    own = grants.where(F.col("permission_name") != "CONNECT").join(grantee, [*DATABASE, "grantee_principal_id"])
    full = _grant_targets(own, objects).join(grantor, [*DATABASE, "grantor_principal_id"], "left")
    return _named(full, databases).select(*DATABASE, "database_name", "principal_name", "permission_name", "state_desc",
                                          "class_desc", "schema_name", "object_name", "column_name", "grantor_name")


def role_matrix(logins: DataFrame) -> DataFrame:
    """Y or N for each enabled login and fixed server role, and for the right to control the server."""
    has = lambda column, name: F.when(F.array_contains(F.coalesce(column, F.array().cast("array<string>")), name), "Y").otherwise("N")
    return logins.where(~F.coalesce("is_disabled", F.lit(False))).select(
        "server_name", "login_name", "type_desc", F.lit("Y").alias("public"),
        *[has("server_roles", r).alias(r) for r in FIXED_ROLES],
        has("server_permissions", "CONTROL SERVER").alias("control_server"))


def orphaned_users(principals: DataFrame, logins: DataFrame, databases: DataFrame) -> DataFrame:
    """Database users whose security identifier belongs to no login of their server. ``same_name_login`` is
    the login to map the user to, if one has the user's name (ignoring case). Users that need no login
    (built-in ones and those that a database authenticates itself) are left out."""
    users = principals.where(F.col("authentication_type_desc").isin("INSTANCE", "WINDOWS") & F.col("sid").isNotNull()
                             & ~F.col("name").isin(BUILT_IN_USERS))
    lost = users.join(logins.select("server_name", "sid").distinct(), ["server_name", "sid"], "left_anti")
    by_name = logins.groupBy("server_name", name_key("login_name").alias("_name")).agg(F.min("login_name").alias("same_name_login"))
    lost = lost.withColumn("_name", name_key("name")).join(by_name, ["server_name", "_name"], "left")
    return _named(lost, databases).select(*DATABASE, "database_name", F.col("name").alias("user_name"), "type_desc", "sid", "same_name_login")


def login_inventory(logins: DataFrame, principals: DataFrame, databases: DataFrame) -> DataFrame:
    """Each login with its policy flags and server roles, and the databases where it has a user (matched by
    security identifier)."""
    users = principals.where(F.col("sid").isNotNull()).select(*DATABASE, "sid").distinct()
    where = _named(users, databases).groupBy("server_name", "sid").agg(
        F.count("*").alias("databases"), F.sort_array(F.collect_set("database_name")).alias("database_names"))
    return logins.where(~F.col("login_name").startswith("##")).join(where, ["server_name", "sid"], "left").select(
        "server_name", "login_name", "type_desc", "is_disabled", "default_database", "is_policy_checked", "is_expiration_checked",
        F.array_sort(F.coalesce("server_roles", F.array().cast("array<string>"))).alias("server_roles"),
        F.coalesce("databases", F.lit(0)).alias("databases"),
        F.coalesce("database_names", F.array().cast("array<string>")).alias("database_names"))


def _current(spark: SparkSession, tables: str, *columns: str) -> list[DataFrame]:
    reports = read_table(spark, tables, "server_reports")
    return [newest_elements(reports, c) for c in columns]


def run_effective_permissions(spark: SparkSession, tables: str) -> DataFrame:
    return effective_permissions(*_current(spark, tables, "database_principals", "role_members", "permission_grants"),
                                 read_table(spark, tables, "object_catalog"), read_table(spark, tables, "db_catalog"))


def run_grant_listing(spark: SparkSession, tables: str) -> DataFrame:
    return grant_listing(*_current(spark, tables, "database_principals", "permission_grants"),
                         read_table(spark, tables, "object_catalog"), read_table(spark, tables, "db_catalog"))


def run_role_matrix(spark: SparkSession, tables: str) -> DataFrame:
    return role_matrix(*_current(spark, tables, "server_logins"))


def run_orphaned_users(spark: SparkSession, tables: str) -> DataFrame:
    return orphaned_users(*_current(spark, tables, "database_principals", "server_logins"), read_table(spark, tables, "db_catalog"))


def run_login_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return login_inventory(*_current(spark, tables, "server_logins", "database_principals"), read_table(spark, tables, "db_catalog"))
