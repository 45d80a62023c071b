import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetwatch.functions.numeric import int_div, rounded_ratio
from fleetwatch.functions.text import statement_text
from fleetwatch.functions.time import boundaries_crossed, hms_label, packed_date_time, packed_duration_seconds
from fleetwatch.functions.xml import hash_key


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_statement_text_cuts_utf16_offsets(spark):
    df = spark.createDataFrame([("a😀bcd", 6, 8), ("a😀bcd", 2, 4), ("abc", 2, -1), (None, 0, 2)], "t string, s int, e int")
    got = [r["v"] for r in df.select(statement_text("t", "s", "e").alias("v")).collect()]
    assert got == ["bc", "😀", "bc", None]


def test_packed_times(spark):
    assert one(spark, packed_date_time(F.lit(20240105), F.lit(93005))) == dt.datetime(2024, 1, 5, 9, 30, 5)
    assert one(spark, packed_date_time(F.lit(20240230), F.lit(93005))) is None
    assert one(spark, packed_duration_seconds(F.lit(13000))) == 5400


def test_boundaries_crossed_counts_boundaries_not_elapsed_time(spark):
    a = F.lit(dt.datetime(2024, 1, 1, 0, 0, 59)).cast("timestamp_ntz")
    b = F.lit(dt.datetime(2024, 1, 1, 0, 1, 0)).cast("timestamp_ntz")
    assert one(spark, boundaries_crossed("MINUTE", a, b)) == 1
    assert one(spark, boundaries_crossed("SECOND", a, b)) == 1
    assert one(spark, boundaries_crossed("DAY", a, b)) == 0


def test_duration_labels(spark):
    assert one(spark, hms_label(F.lit(3725), "words")) == "1 hs 2 mins 5 secs"
    assert one(spark, hms_label(F.lit(3725), "clock")) == "01:02:05"
    assert one(spark, hms_label(F.lit(400000), "clock")) == "111:06:40"
    assert one(spark, hms_label(F.lit(90061), "days")) == "1d 01:01:01"


def test_hash_key(spark):
    assert one(spark, hash_key(F.lit("18446744073709551615"))) == "FFFFFFFFFFFFFFFF"
    assert one(spark, hash_key(F.lit("-1"))) == "FFFFFFFFFFFFFFFF"
    assert one(spark, hash_key(F.lit("0"))) == "0000000000000000"
    assert one(spark, hash_key(F.lit("255"))) == "00000000000000FF"
    assert one(spark, hash_key(F.lit("abc"))) is None


def test_rounded_ratio_is_half_away_from_zero_on_exact_values(spark):
    assert one(spark, rounded_ratio(F.lit(285), F.lit(1000), 2)) == Decimal("0.29")
    assert one(spark, rounded_ratio(F.lit(-285), F.lit(1000), 2)) == Decimal("-0.29")
    assert one(spark, rounded_ratio(F.lit(2675), F.lit(1000), 2)) == Decimal("2.68")
    assert one(spark, rounded_ratio(F.lit(1), F.lit(3), 4)) == Decimal("0.3333")
    assert one(spark, rounded_ratio(F.lit(1), F.lit(0), 2)) is None


def test_int_div_truncates_toward_zero(spark):
    assert one(spark, int_div(F.lit(7), F.lit(2))) == 3
    assert one(spark, int_div(F.lit(-7), F.lit(2))) == -3
    assert one(spark, int_div(F.lit(7), F.lit(0))) == 0
    assert one(spark, int_div(F.lit(7), F.lit(0), None)) is None


def test_largest_unit_labels_and_text_after_a_delimiter(spark):
    from fleetwatch.functions.text import after_last
    from fleetwatch.functions.time import hms_label

    labels = {0: "0 seconds", 1: "1 second", 59: "59 seconds", 60: "1 minute", 7199: "1 hour", 7200: "2 hours", 200000: "2 days"}
    assert {n: one(spark, hms_label(F.lit(n), "unit")) for n in labels} == labels
    assert one(spark, hms_label(F.lit(None).cast("long"), "unit")) is None
    assert one(spark, after_last(F.lit("a\\b\\c.bak"), "\\")) == "c.bak"
    assert one(spark, after_last(F.lit("abc"), ".")) is None


def test_names_that_differ_in_case_and_accents_match(spark):
    from fleetwatch.functions.text import name_key

    a = spark.createDataFrame([("Catálogo",), ("Ledger",)], "n string").select(name_key("n", ignore_accents=True).alias("k"))
    b = spark.createDataFrame([("CATALOGO",), ("Sales",)], "n string").select(name_key("n", ignore_accents=True).alias("k"))
    assert a.join(b, "k").count() == 1


def test_latest_per_key_with_ties(spark):
    from fleetwatch.operators.ranking import latest_per_key

    df = spark.createDataFrame([("a", 2, 1), ("a", 2, 2), ("a", 1, 3), ("b", 1, 4)], "k string, t int, i int")
    assert latest_per_key(df, ["k"], [F.col("t").desc()]).count() == 2
    assert {r["i"] for r in latest_per_key(df, ["k"], [F.col("t").desc()], ties=True).collect()} == {1, 2, 4}
