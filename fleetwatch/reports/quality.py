"""Data-quality and statistics jobs over the order tables: constraint validation, full-scan
equal-depth histograms and histogram range estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators.prefix import prefix_sum
from fleetwatch.sources.tables import read_table

# Foreign keys of the order tables: (child table, child column, parent table, parent column); each
# is named 'FK <child>.<column> -> <parent>.<column>'.
FOREIGN_KEYS = [
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
]
# Checks of the order tables: (table, condition that valid rows satisfy); each is named
# 'CHECK <table> <condition>'.
CHECKS = [
    ("lineitem", "l_quantity > 0"),
    ("lineitem", "l_discount between 0 and 1"),
    ("orders", "o_totalprice >= 0"),
]


def validate_constraints(tables: dict[str, DataFrame], foreign_keys=FOREIGN_KEYS, checks=CHECKS) -> DataFrame:
    """Run the checks that untrusted constraints would enforce and count violating rows.

    A foreign key is violated by a non-null child value without an equal parent value (left join
    to the distinct parent keys); a check is violated only when its condition is false, so NULL
    passes. Every repeated child row counts; ``checked_rows`` is the child table's size. Child
    keys are pre-aggregated before the join, so hot keys do not skew it.
    """
    parts = []
    for child, ccol, parent, pcol in foreign_keys:
        name = f"FK {child}.{ccol} -> {parent}.{pcol}"
        keys = tables[parent].select(F.col(pcol).alias(ccol)).where(F.col(ccol).isNotNull()).distinct() \
            .withColumn("_found", F.lit(True))
        # child rows are first counted per key (combined map-side), so a key repeated in a third of
        # the child rows is one row in the join
        per_key = tables[child].groupBy(ccol).agg(F.count("*").alias("_rows"))
        counted = per_key.join(keys, ccol, "left").agg(
            F.coalesce(F.sum(F.when(F.col(ccol).isNotNull() & F.col("_found").isNull(), F.col("_rows"))), F.lit(0))
            .alias("violating_rows"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("checked_rows"))
        parts.append(counted.select(F.lit(name).alias("constraint_name"), F.lit("FK").alias("kind"),
                                    F.lit(child).alias("table_name"), "violating_rows", "checked_rows"))
    by_table: dict[str, list] = {}
    for table, cond in checks:
        by_table.setdefault(table, []).append((f"CHECK {table} {cond}", cond))
    for table, items in by_table.items():
        counts = tables[table].agg(
            F.count("*").alias("checked_rows"),
            *[F.count_if(F.expr(f"NOT ({cond})")).alias(f"_v{i}") for i, (_, cond) in enumerate(items)])
        for i, (name, _) in enumerate(items):
            parts.append(counts.select(F.lit(name).alias("constraint_name"), F.lit("CHECK").alias("kind"),
                                       F.lit(table).alias("table_name"), F.col(f"_v{i}").alias("violating_rows"),
                                       "checked_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_histogram(values: DataFrame, column: str, steps: int = 200, name: str | None = None) -> DataFrame:
    """Full-scan equal-depth histogram of ``column`` in the step shape range estimates read.

    Step keys are the values at sorted positions ceil(k N / steps), k = 1..steps (distinct), so
    the maximum is always a key. Per key: rows equal to it, rows and distinct values strictly
    between the previous key and it, and their average. Value counts are aggregated first and the
    running counts are distributed prefix sums, so no task sees the whole column.
    Law: the sum of eq_rows and range_rows is the number of non-null values.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = v.groupBy("v").agg(F.count("*").alias("c"))
    cum = prefix_sum(counts, "v", "c", "cum", total="_n")
    below = F.floor(F.col("cum") * steps / F.col("_n"))
    before = F.floor((F.col("cum") - F.col("c")) * steps / F.col("_n"))
    flagged = cum.withColumn("is_key", (below > before).cast("int"))
    keyed = prefix_sum(flagged, "v", "is_key", "keys_upto")
    step = F.when(F.col("is_key") == 1, F.col("keys_upto")).otherwise(F.col("keys_upto") + 1)
    agg = keyed.withColumn("step_number", step).groupBy("step_number").agg(
        F.max(F.when(F.col("is_key") == 1, F.col("v"))).alias("range_high_key"),
        F.sum(F.when(F.col("is_key") == 1, F.col("c")).otherwise(0)).alias("eq_rows"),
        F.sum(F.when(F.col("is_key") == 0, F.col("c")).otherwise(0)).alias("range_rows"),
        F.count_if(F.col("is_key") == 0).alias("distinct_range_rows"))
    return agg.select(
        F.lit(name or column).alias("column_name"), F.col("step_number").cast("int"), "range_high_key",
        F.col("eq_rows").cast("long"), F.col("range_rows").cast("long"), F.col("distinct_range_rows").cast("long"),
        F.when(F.col("distinct_range_rows") == 0, F.lit(1.0))
        .otherwise(F.col("range_rows") / F.col("distinct_range_rows")).alias("avg_range_rows"))


def histogram_range_rows(values: DataFrame, column: str, lo: float = 10, hi: float = 20, steps: int = 200,
                         name: str | None = None) -> DataFrame:
    """Estimate the rows with lo <= value <= hi by summing the histogram steps whose upper key lies
    in the range, beside the actual count."""
    h = column_histogram(values, column, steps, name)
    inside = (F.col("range_high_key") >= lo) & (F.col("range_high_key") <= hi)
    est = h.agg(F.count_if(inside).alias("steps"),
                F.coalesce(F.sum(F.when(inside, F.col("range_rows") + F.col("eq_rows"))), F.lit(0)).alias("estimated_rows"),
                F.lit(None).cast("long").alias("actual_rows"))
    v = F.col(column).cast("double")
    actual = values.agg(F.lit(None).cast("long").alias("steps"), F.lit(None).cast("long").alias("estimated_rows"),
                        F.count_if((v >= lo) & (v <= hi)).alias("actual_rows"))
    both = est.unionByName(actual).agg(*[F.max(c).alias(c) for c in ("steps", "estimated_rows", "actual_rows")])
    return both.select(
        F.lit(name or column).alias("column_name"), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"),
        F.col("steps").cast("long"), F.col("estimated_rows").cast("long"), F.col("actual_rows").cast("long"))


def run_validate_constraints(spark: SparkSession, tables: str) -> DataFrame:
    names = ["lineitem", "orders", "customer", "part", "supplier"]
    return validate_constraints({n: read_table(spark, tables, n) for n in names})


def run_column_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return column_histogram(read_table(spark, tables, "lineitem"), "l_quantity", name="lineitem.l_quantity")


def run_histogram_range_rows(spark: SparkSession, tables: str) -> DataFrame:
    return histogram_range_rows(read_table(spark, tables, "lineitem"), "l_quantity", name="lineitem.l_quantity")
