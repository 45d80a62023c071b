"""Removal of passages that repeat across a corpus, by runs of consecutive sentences."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import pieces, read_corpus, stored
from fleetwatch.llm.shingles import mix, words_of

#: A sentence ends with a mark or a line. One of more words than this is cut before words that its own
#: words decide, so that copies of a passage fall into equal sentences wherever they stand.
LONGEST = 10
#: A span is a run of sentences with at least this many words, and no longer than that takes. A passage
#: of 2 * LONGEST + WORDS words holds a whole one, whatever surrounds it.
WORDS = 30
#: One document in SAMPLE shows which spans are common; those are dealt out over SHARDS tasks each.
SAMPLE, COMMON, SHARDS = 64, 10_000, 64
_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


def _slide(pick: np.ufunc, x: np.ndarray) -> np.ndarray:
    """``pick`` (minimum or maximum) of each LONGEST neighbours in ``x``."""
    size = 1
    while size < LONGEST:
        step = min(size, LONGEST - size)
        x = pick(x[:-step], x[step:])
        size += step
    return x


def sentence_starts(hashes: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The first word of each sentence: all in ``new``, and among any LONGEST words in a row without one
    of these, the one with the smallest hash."""
    keys = np.where(new, np.uint64(0), hashes)
    edge = np.zeros(LONGEST - 1, np.uint64)
    smallest = _slide(np.minimum, np.append(keys, edge))  # from each word on
    return np.flatnonzero(keys == _slide(np.maximum, np.append(edge, smallest)))


def spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shortest span from each sentence on and the shortest up to each: the number of its text, its
    first byte and end in the text's UTF-8 form, and two hashes of its words. Sentences too near a
    text's end begin none, and those too near its start end none."""
    w = words_of(texts)
    n = len(w.hashes)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty((2, 0), np.int64)
    lines = np.cumsum(w.raw == 10)
    closed = np.isin(w.raw[w.ends - 1], [ord(c) for c in ".!?"])
    new = np.append(True, closed[:-1] | (lines[w.starts[1:]] != lines[w.ends[:-1] - 1]))
    first = sentence_starts(w.hashes, new)
    after = np.append(first[1:], n)
    number = np.arange(len(first))
    ahead = np.searchsorted(after, first + WORDS)
    back = np.searchsorted(first, after - WORDS, side="right") - 1
    # a span up to a sentence that is also the shortest from its own start on is there already
    more = (back >= 0) & (ahead[back] != number)
    begin, last = np.append(number, back[more]), np.append(ahead, number[more])
    fits = last < len(first)
    first, last = first[begin[fits]], after[last[fits]] - 1
    fits = w.owner[first] == w.owner[last]
    first, last = first[fits], last[fits]
    hashes = []
    for base in _BASES:  # of a sum of all words times powers of the base, the span's part, moved to the start
        power = _powers(base, n)
        total = np.append(np.uint64(0), np.cumsum(w.hashes * power[:n], dtype=np.uint64))
        back = _powers(np.uint64(pow(int(base), -1, 1 << 64)), n)
        hashes.append(mix((total[last + 1] - total[first]) * back[first]).view(np.int64))
    owner = w.owner[first]
    return owner, w.starts[first] - w.begins[owner], w.ends[last] - w.begins[owner], np.array(hashes)


def common_spans(sample: DataFrame) -> DataFrame:
    """Hashes h0 of the spans that are over one in COMMON of all, judged by a sample; there can't be more than
    COMMON. It only decides how the work is dealt out, never what is found."""
    counts = sample.groupBy("h0").count().checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") > max(total / COMMON, 8)).select("h0", F.lit(True).alias("is_common"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, text without the sentences that an earlier passage covers, and removed,
    the places (first byte and end in the original text's UTF-8 form) that were cut out.

    Every span of consecutive sentences is hashed. Of equal spans the first, by document id and place,
    stays, and the sentences under all others go, however many there are; where one overlaps the first,
    only what lies beyond it goes. So every repeat of 50 words and more is found. NULL texts stay NULL and
    texts shorter than a span stay as they are. Rows that repeat an id count as one document, so
    neither loses text to the other. An empty table gives an empty result.
    """
    def hashed(batches):
        import pandas as pd

        for pdf in batches:
            at = 0
            for some in pieces(pdf["text"].tolist()):
                owner, start, end, hashes = spans(some)
                ids = pdf["doc_id"].iloc[at + owner].reset_index(drop=True)
                at += len(some)
                yield pd.DataFrame({"doc_id": ids, "start": start, "end": end, "h0": hashes[0], "h1": hashes[1]})

    def cut(batches):
        for pdf in batches:
            places, texts = [], []
            for text, removed in zip(pdf["text"], pdf["removed"]):
                merged: list[list[int]] = []
                for a, b in sorted((r["start"], r["end"]) for r in ([] if removed is None else removed)):
                    if merged and a <= merged[-1][1] + 1:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                if merged:
                    raw, kept, last = text.encode("utf-8", "replace"), [], 0
                    for a, b in merged:
                        kept.append(raw[last:a])
                        last = b
                    text = b"".join([*kept, raw[last:]]).decode("utf-8")
                texts.append(text)
                places.append([{"start": a, "end": b} for a, b in merged])
            yield pdf[["doc_id"]].assign(text=texts, removed=places)

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    place = "array<struct<start: int, end: int>>"
    def spans_in(some: DataFrame) -> DataFrame:
        return some.where("text is not null").mapInPandas(hashed, f"doc_id {kind}, start int, end int, h0 long, h1 long")

    # spans are dealt out once, with their places; those of very common passages over several tasks each
    common = common_spans(spans_in(texts.where(F.xxhash64("doc_id") % SAMPLE == 0)))
    shard = F.when(F.col("is_common"), F.pmod(F.xxhash64("doc_id", "start"), F.lit(SHARDS))).otherwise(0)
    found = spans_in(texts).join(F.broadcast(common), "h0", "left").withColumn("shard", shard)
    equal, span = Window.partitionBy("h0", "h1", "shard"), F.struct("doc_id", "start", "end")
    found = found.withColumn("n", F.count(F.lit(1)).over(equal)).withColumn("first", F.min(span).over(equal))
    repeated = stored(found.where("n > 1 or is_common").drop("n", "shard"), "repeated-spans")
    firsts = repeated.where("is_common").groupBy("h0", "h1").agg(F.min("first").alias("_first"))
    later = repeated.join(F.broadcast(firsts), ["h0", "h1"], "left").withColumn("first", F.coalesce("_first", "first"))
    later = later.withColumn(
        "start", F.when(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("start") < F.col("first.end")),
                        F.col("first.end")).otherwise(F.col("start"))).where("start < end")
    removed = later.select("doc_id", "start", "end").distinct().groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("removed")).withColumnRenamed("doc_id", "_id")
    return texts.join(removed, texts.doc_id.eqNullSafe(removed._id), "left").select("doc_id", "text", "removed").mapInPandas(
        cut, f"doc_id {kind}, text string, removed {place}")


def run_remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that an earlier document holds already."""
    return remove_repeated_passages(read_corpus(spark, tables, "documents"))
