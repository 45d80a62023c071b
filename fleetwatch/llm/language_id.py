"""Language proportions of texts: a mixture of n-gram models fitted to each text."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType
from pyspark.sql.window import Window

from fleetwatch.llm.corpus import read_corpus, stored

#: Hash buckets of letter trigrams.
GRAMS = 1 << 15
#: Training texts a language, taken by a hash of their id.
TRAINING_TEXTS = 1500
PARTS = 64
ROUNDS = 12
UNKNOWN = "und"


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from learning: crc32 of its id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's trigrams that hold a letter, in lower case, and how often each occurs.
    Runs of other characters count as one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32)[np.append(True, letter[1:] | letter[:-1])].astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    buckets = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)
    counts = np.bincount(buckets, minlength=GRAMS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          texts: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and the log probabilities of trigrams in each (smoothed), from ``texts`` texts a
    language at most: those with the smallest hash of their id. Rows that are held out or have no id
    are left out; rows that share a chosen id all count."""
    rows = docs.where(~held_out(id_col) & F.col(id_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.xxhash64(id_col).alias("place"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    places = rows.select("lang", "place")
    # a common language is thinned out in parts first, so that no task ranks all of its texts
    for part in (F.pmod(F.xxhash64("place"), F.lit(PARTS)), F.lit(0)):
        order = Window.partitionBy("lang", part).orderBy("place")
        places = places.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts).drop("rank")
    # one row a language, written so that Spark knows how small it is: texts are chosen where they are read
    last = stored(places.groupBy(F.col("lang").alias("of")).agg(F.max("place").alias("last")), "training-texts")

    def count(batches):
        import pandas as pd

        totals: dict[str, np.ndarray] = {}
        for pdf in batches:
            for lang, text in zip(pdf["lang"], pdf["text"]):
                found, counts = gram_counts(text)
                totals.setdefault(lang, np.zeros(GRAMS, np.int64))[found] += counts
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": found, "n": total[found]})

    chosen = rows.join(last, (F.col("lang") == F.col("of")) & (F.col("place") <= F.col("last")))
    sums = chosen.select("lang", "text").mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    table = np.full((len(langs), GRAMS), 0.05)
    table[[langs.index(x) for x in sums["lang"]], sums["gram"]] += sums["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def proportions(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights by expectation-maximisation and the log likelihood they reach. ``likelihood``
    has a row for each n-gram and a column for each language."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = counts.sum()
    for _ in range(ROUNDS):
        joint = likelihood @ share
        new = share * ((counts / joint) @ likelihood) / total
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float(counts @ np.log(likelihood @ share))


def identify(text: str, table: np.ndarray) -> np.ndarray | None:
    """Each language's share of a text, 0 for those outside the chosen set; None without a letter.

    From the set of all languages, the one with the smallest share is dropped as long as that does
    not lower the likelihood by more than the penalty for a language (BIC)."""
    grams, counts = gram_counts(text) if any(map(str.isalpha, text)) else ((), ())
    if not len(grams):
        return None
    logs = table[:, grams].T
    top = logs.max(axis=1, keepdims=True)
    likelihood = np.exp(logs - top)
    chosen = np.arange(len(table))
    penalty = 0.5 * math.log(counts.sum() + 1)
    # one language alone is tried first: nearly all texts need no more
    alone = counts @ np.log(likelihood)
    share, reached = proportions(likelihood, counts)
    while len(chosen) > 1:
        rest = np.delete(np.arange(len(chosen)), share.argmin())
        if len(rest) == 1:
            less, level = np.ones(1), float(alone[chosen[rest[0]]])
        else:
            less, level = proportions(likelihood[:, chosen[rest]], counts)
        if reached - level > penalty:
            break
        chosen, share, reached = chosen[rest], less, level
    out = np.zeros(len(table))
    out[chosen] = share
    return out


def language_shares(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred (the language with the largest share of the text), score
    (that share) and languages (all that the text holds, largest first).

    ``und`` with score 0 stands for a text that is NULL or has no letter, or a model without languages.
    Rows are judged one by one, so repeated rows get equal results; an empty table gives none.
    """
    langs, table = model

    def predict(batches):
        import pyarrow as pa

        for batch in batches:  # not in pandas, where a NULL would round the ids beside it
            rows = []
            for text in batch.column("text").to_pylist():
                share = identify(text, table) if text and langs else None
                if share is None:
                    rows.append((UNKNOWN, 0.0, []))
                else:
                    order = [k for k in np.argsort(-share, kind="stable") if share[k] > 0]
                    rows.append((langs[order[0]], min(1.0, float(share[order[0]])), [langs[k] for k in order]))
            kinds = {"lang_pred": pa.string(), "score": pa.float64(), "languages": pa.list_(pa.string())}
            found = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], names=["doc_id", *kinds])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = StructType([rows.schema["doc_id"]]).add("lang_pred", "string").add("score", "double").add("languages", ArrayType(StringType()))
    return rows.mapInArrow(predict, found)


def run_language_shares(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    docs = read_corpus(spark, tables, "documents")
    found = language_shares(docs, learn(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "languages")
