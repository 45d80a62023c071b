"""Cases that once gave wrong results: changing range sums, oversized hashes, mixed lookup rows and others."""

import os

from pyspark.sql import functions as F

from fleetwatch.functions.xml import hash_key
from fleetwatch.operators.prefix import prefix_sum
from fleetwatch.reports.fulltext import term_document_counts
from fleetwatch.sources.ingest import read_logs
from fleetwatch.sources.storage import read_versioned, upsert


def test_prefix_sum_over_a_million_keys(spark):
    n = 1_000_000
    rows = spark.range(n).select(F.col("id").cast("double").alias("v"), F.lit(1).alias("c"), F.lit("x").alias("more"))
    wrong = prefix_sum(rows.repartition(7), "v", "c", "upto", total="all").where(
        (F.col("upto") != F.col("v") + 1) | (F.col("all") != n))
    assert wrong.count() == 0


def test_hash_beyond_64_bits_is_null(spark):
    rows = spark.createDataFrame([("18446744073709551615",), ("18446744073709551616",), ("-1",), ("9" * 50,)], "h string")
    assert [r[0] for r in rows.select(hash_key("h")).collect()] == ["F" * 16, None, "F" * 16, None]


def test_terms_are_cut_before_lower_case(spark):
    docs = spark.createDataFrame([("tr", "İstanbul")], "lang string, text string")
    assert [r["term"] for r in term_document_counts(docs).collect()] == ["i̇stanbul"]


def test_merge_goes_on_after_one_that_broke_off(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = spark.createDataFrame([(1, "a")], "k int, v string")
    upsert(rows, path, ["k"])
    os.makedirs(os.path.join(path, "version=2"))  # without a commit
    upsert(rows.withColumn("v", F.lit("b")), path, ["k"])
    assert [tuple(r) for r in read_versioned(spark, path).collect()] == [(1, "b")]


def test_readable_logs_in_a_folder_with_a_space(spark, scratch):
    folder = os.path.join(scratch, "error logs+1")
    spark.sql("select timestamp_ntz'2026-11-01' log_date, 's' server_name, 'p' process_info, 't' text, 'f' log_file").write.parquet(folder)
    lines, unreadable = read_logs(spark, folder)
    assert lines.count() == 1
    assert [r["path"] for r in unreadable.where("path like '%.parquet'").collect()] == []


def test_a_corrected_rerun_drops_dates_it_no_longer_has(spark, scratch):
    import datetime as dt

    from fleetwatch.schemas import WAIT_SNAPSHOTS
    from fleetwatch.sources.ingest import ingest_wait_snapshots

    row = lambda day, kind: ("s", dt.datetime(2026, 11, day), kind, 1, 2, 3, 1)
    load = lambda name, *rows: sorted((r["collected_at"].day, r["wait_type"]) for r in (
        spark.createDataFrame(rows, WAIT_SNAPSHOTS).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/{name}"),
        ingest_wait_snapshots(spark, f"{scratch}/{name}", f"{scratch}/history"))[1].collect())
    assert load("a", row(1, "A"), row(2, "A")) == [(1, "A"), (2, "A")]
    assert load("a", row(2, "A"), row(2, "B")) == [(2, "A"), (2, "B")]
    # the dropped row is not taken for stored when another batch brings it
    assert load("b", row(1, "A"), row(2, "B")) == [(1, "A"), (2, "A"), (2, "B")]


def test_more_than_one_document_is_malformed(spark):
    from fleetwatch.functions.xml import is_malformed, parse_event

    good = '<event name="a"><data name="x"><value>1</value></data></event>'
    docs = {good: False, good + "\n <!-- </event> b --> ": False, good.replace("1", "<![CDATA[</event> b]]>"): False, '<event name="a"/>': False,
            good + "text": True, good + good: True, '<event name="a"/>text': True, good[:-3]: True}
    df = spark.createDataFrame([(d,) for d in docs], "d string").select("d", is_malformed(parse_event("d")).alias("bad"))
    assert {r["d"]: r["bad"] for r in df.collect()} == docs


def test_inventory_joins_the_exports_of_several_collectors(spark, scratch):
    from fleetwatch.reports.inventory import run_fleet_database_inventory
    from fleetwatch.schemas import TABLES

    for server in ("s1", "s2"):
        for name in ("db_catalog", "fleet_servers"):
            row = {"server_name": server, "database_id": 5, "name": "Sales", "environment": " PROD "}
            schema = TABLES[name]
            spark.createDataFrame([tuple(row.get(c) for c in schema.names)], schema).write.parquet(f"{scratch}/{server}/{name}")
    found = run_fleet_database_inventory(spark, f"{scratch}/s1", f"{scratch}/s2").collect()
    assert sorted((r["server_name"], r["environment"]) for r in found) == [("s1", "prod"), ("s2", "prod")]
