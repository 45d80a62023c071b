"""From raw documents to encoded training text: the stages, each written before the next reads it."""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import read_corpus, stored
from fleetwatch.llm.exact_dedup import exact_duplicates
from fleetwatch.llm.language_id import GRAMS, UNKNOWN, language_shares, learn
from fleetwatch.llm.near_duplicates import near_duplicates
from fleetwatch.llm.sentence_pieces import read_model, round_trip
from fleetwatch.llm.source_mixing import mix_sources


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column, which names each row by its file and place there, and that column's
    name. The key is the same whenever the rows are read; rows that don't come from files are written first."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    for rows in (lambda: docs, lambda: stored(docs, "documents")):
        try:
            rows = rows()
            place = rows.metadataColumn("_metadata")
            return rows.select("*", F.md5(F.concat_ws(":", place["row_index"], place["file_path"])).alias(key)), key
        except AnalysisException as error:
            unread = error
    raise unread


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts in which no language can be found: those that are NULL or have no letter. Each row is
    judged by itself, whatever its doc_id."""
    langs, table = learn(docs)
    if not langs:  # nothing to learn from: all texts with a letter are in one language without a name
        langs, table = [""], np.zeros((1, GRAMS))
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language_shares(rows, (langs, table), id_col="row").where(F.col("lang_pred") != UNKNOWN)
    return found.select("doc_id.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts: the one with the largest doc_id. Rows without a doc_id
    go first; different texts that share one all stay."""
    rows, key = _with_row_key(docs)
    named = rows.select(F.struct("doc_id", F.col(key).alias("key")).alias("id"), "text")
    kept = exact_duplicates(named, id_col="id").where("kept").select(F.col("doc_id.key").alias(key))
    return rows.join(kept, key, "left_semi").drop(key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: the one with the smallest doc_id. Rows without a
    doc_id go first; different texts that share one all stay, and so do texts without words."""
    rows, key = _with_row_key(docs)
    first = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("~"))
    named = rows.select(F.concat(first, F.lit(":"), key).alias("id"), "text")
    kept = near_duplicates(named, id_col="id").where("doc_id = component_id").select(
        F.substring_index("doc_id", ":", -1).alias(key))
    return rows.join(kept, key, "left_semi").drop(key)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that large sources are damped. Rows that share a doc_id share their fate."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text and digests its ids and what they decode to."""
    return round_trip(docs, read_model())


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
