"""Exact duplicates by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import ascii_lower, read_corpus, stored

FAN_IN = 16
LEVELS = 2


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the SHA-256 of its text in lower case (A-Z only; NULL counts as
    empty) and the text's length in bytes."""
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("_text")).select(
        "doc_id", F.sha2("_text", 256).alias("text_sha256"), F.octet_length("_text").alias("n_bytes"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest") -> DataFrame:
    """Groups of rows whose texts are equal after lower-casing A-Z, and the row of each that stays.

    Rows are dealt into FAN_IN ** LEVELS runs. Each run keeps one entry per digest: the id to keep
    and the number of copies. Then FAN_IN runs at a time merge into one, level by level, so no task
    sees more than FAN_IN entries of a digest however many copies it has. The way back down is the
    same: the result reaches the rows through the entries of their runs, not in one hot join key.
    An entry is merged only when digest and byte length agree.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256. NULL and empty
    texts form one group. Of rows that repeat the kept id, one is marked as kept. An empty table
    gives an empty result. ``keep`` is ``largest`` or ``smallest``, by id; a NULL id stays only if
    its group has no other.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    key = ["text_sha256", "n_bytes"]
    rows = stored(text_digests(docs, id_col, text_col).select(
        "*", F.monotonically_increasing_id().alias("row")), "text-digests").withColumn(
        "run", F.pmod(F.xxhash64("row"), F.lit(FAN_IN ** LEVELS)).cast("int"))
    order = F.struct(F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull(), "doc_id", "row")
    best = F.max if keep == "largest" else F.min
    first = rows.groupBy("run", *key).agg(best(order).alias("best"), F.count(F.lit(1)).alias("copies"))
    runs = first
    for _ in range(LEVELS):
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")).groupBy("run", *key).agg(
            best("best").alias("best"), F.sum("copies").alias("copies"))
    groups = first.select("run", *key).join(
        runs.select(*key, F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"),
                    F.col("copies").alias("group_size")), key)
    return rows.join(groups, ["run", *key]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256")


def run_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among all documents; of equal texts the largest doc_id stays."""
    return exact_duplicates(read_corpus(spark, tables, "documents"))
