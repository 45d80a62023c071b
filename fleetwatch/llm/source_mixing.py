"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import read_corpus, stored

#: Copies of one document at most as often as once in 10**12 documents of the highest rate.
TAIL = 1e-12
#: Without given weights, a source weighs its size to this power: large sources are damped.
DAMPING = 0.7


def poisson_count(uniform: Column, rate: Column, highest: float) -> Column:
    """How often a Poisson variable with mean ``rate`` occurs for a uniform number: the inverse of its
    distribution function, summed term by term up to the tail of the highest rate."""
    terms, below, term = 1, 0.0, math.exp(-highest)
    while below + term < 1 - TAIL and terms < 1000:
        below, term, terms = below + term, term * highest / terms, terms + 1
    start = F.struct(F.exp(-rate).alias("term"), F.exp(-rate).alias("sum"), F.lit(0).alias("n"))
    step = lambda s, k: F.when(uniform < s["sum"], s).otherwise(F.struct(
        (s["term"] * rate / k).alias("term"), (s["sum"] + s["term"] * rate / k).alias("sum"), k.alias("n")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(terms)), start, step, lambda s: s["n"])


def replication_rates(docs: DataFrame, weights: dict[str, float] | None = None, total: float = 1.0,
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per source: its bytes and ``rate``, the mean number of copies of each of its documents that gives
    it its share of the output.

    The output has ``total`` times the bytes of the input. Sources missing in ``weights`` weigh 0; without
    weights, each weighs its size to the power DAMPING. NULL is a source of its own (key None)."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("double")).alias("bytes"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("bytes", F.lit(DAMPING)))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("weights must not be negative")
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "source string, weight double")
        weighed = sizes.join(given.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")),
                             "left").drop("_source").fillna(0.0, ["weight"])
    sums = weighed.agg(F.sum("weight").alias("_weights"), F.sum("bytes").alias("_all"))
    rate = F.col("weight") / F.col("_weights") * F.col("_all") * total / F.col("bytes")
    return weighed.join(F.broadcast(sums)).select(
        "source", "bytes", F.when((F.col("bytes") > 0) & (F.col("_weights") > 0), rate).otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, total: float = 1.0, seed: int = 17,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with every row repeated or dropped so that sources reach their target weights, in random
    order.

    A hash of seed and id gives each document a uniform number, and the inverse Poisson distribution
    with its source's rate turns that into a number of copies. A rerun, or a task repeated after a
    loss, thus gives the same copies, and rows that repeat an id get equal counts. Copies are then
    dealt over all partitions by a hash of id and copy and sorted by it. A source without text is
    dropped. Columns stay as they are, whatever their names. An empty table gives an empty result.
    """
    # written first, so that Spark knows the size before it plans the join: few sources are sent to the
    # texts, and only for very many are texts dealt by source
    rates = stored(replication_rates(docs, weights, total, source_col, text_col).select(
        F.col("source").alias("of"), "rate"), "rates")
    highest = rates.agg(F.max("rate")).first()[0] or 0.0
    if highest > 500:
        raise ValueError(f"a source would be repeated {highest:.0f} times; give it a smaller weight")
    # whole rows travel in one column, so that no name of theirs can clash
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    counted = rows.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "id", poisson_count(uniform, F.col("rate"), highest).alias("n")).where("n > 0")
    copies = counted.select("row", "id", F.explode(F.sequence(F.lit(1), "n")).alias("copy")).select(
        "row", F.xxhash64(F.lit(seed + 1), "id", "copy").alias("place"))
    return copies.repartition("place").sortWithinPartitions("place").select("row.*")


def run_mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """All documents mixed so that large sources are damped."""
    return mix_sources(read_corpus(spark, tables, "documents"))
