"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. Features of a line and of its neighbours speak for one or the
other, and a line tends to be what the line before it is. Forward and backward passes give each
line's probability of being good; weighted by length, they average to the document's quality.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import pieces, read_corpus
from fleetwatch.llm.language_id import held_out

#: Labelled documents that the model is fitted to, taken by a hash of their id.
TRAINING_TEXTS = 6000
STEPS = 200
KINDS = 6  # white space, lower-case and other letters, capitals, digits, marks of prose, other symbols
MARKS = set(".,;:!?'\"()-")


@cache
def _kinds() -> np.ndarray:
    def kind(c: str) -> int:
        return (0 if c.isspace() else 2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit()
                else 4 if c in MARKS else 5)
    return np.fromiter((kind(chr(c)) for c in range(0x110000)), np.uint8, 0x110000)


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for every line of every text, the lines' lengths, and each text's number of
    lines. An empty text has one empty line."""
    split = [t.split("\n") for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    lines = [x for s in split for x in s]
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    kinds = _kinds()[codes]
    starts = np.concatenate([[0], np.cumsum(length + 1)[:-1]])
    each = np.stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(KINDS)], axis=1)
    each[:, 0] -= 1  # the line's end
    inside = kinds != 0
    words = np.add.reduceat(inside & ~np.append(False, inside[:-1]), starts, dtype=np.int64)
    runs = np.add.reduceat((kinds >= 4) & np.append(False, codes[1:] == codes[:-1]), starts, dtype=np.int64)
    repeated = np.fromiter((r for s in split for r in _repeats(s)), bool, len(lines))
    n = np.maximum(length, 1)
    features = np.column_stack([
        each / n[:, None], runs / n, np.log1p(length) / 5, np.log1p(words) / 4,
        length / np.maximum(words, 1) / 10, np.minimum(words, 3) / 3, repeated,
        [x[-1:] in ".!?" and x != "" for x in lines]])
    return features.astype(np.float32), length, counts


def _repeats(lines: list[str]) -> list[bool]:
    """Whether each line occurred before in the same text."""
    seen: set[str] = set()
    return [x in seen or bool(seen.add(x)) for x in lines]


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it in the same text, and a constant."""
    ends = np.cumsum(counts)
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    before[ends - counts] = 0
    after[ends - 1] = 0
    return np.hstack([features, before, after, np.ones((len(features), 1), np.float32)])


@dataclass
class LineModel:
    """Weights of the features for "good", and log weights of good or bad after good or bad."""

    weights: np.ndarray
    steps: np.ndarray


def marginals(model: LineModel, inputs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of steps between labels."""
    good = np.exp(np.clip(inputs @ model.weights, -30, 30))
    emit = np.column_stack([1 / (1 + good), good / (1 + good)])
    steps = np.exp(model.steps)
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    live = np.searchsorted(-counts[order], -np.arange(counts.max()), side="left")  # texts with more than t lines
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[first] = emit[first]
    ahead[first] /= ahead[first].sum(axis=1, keepdims=True)
    for t in range(1, len(live)):
        at = first[: live[t]] + t
        x = ahead[at - 1] @ steps * emit[at]
        ahead[at] = x / x.sum(axis=1, keepdims=True)
    for t in range(len(live) - 2, -1, -1):
        at = first[: live[t + 1]] + t
        x = (emit[at + 1] * back[at + 1]) @ steps.T
        back[at] = x / x.sum(axis=1, keepdims=True)
    both = ahead * back
    both /= both.sum(axis=1, keepdims=True)
    later = np.ones(len(emit), bool)
    later[first] = False
    at = np.flatnonzero(later)
    pairs = ahead[at - 1][:, :, None] * steps * (emit[at] * back[at])[:, None, :]
    return both[:, 1], (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit(inputs: np.ndarray, counts: np.ndarray, good: np.ndarray) -> LineModel:
    """The most likely model for texts whose lines all have their text's label, found by gradient
    steps with momentum and a light penalty on large weights."""
    labels = np.repeat(good.astype(float), counts)
    seen = np.diag([((counts - 1) * (1 - good)).sum(), ((counts - 1) * good).sum()]).astype(float)
    model = LineModel(np.zeros(inputs.shape[1]), np.zeros((2, 2)))
    size = len(inputs)
    means, squares = np.zeros(inputs.shape[1] + 4), np.zeros(inputs.shape[1] + 4)
    for k in range(1, STEPS + 1):
        p, pairs = marginals(model, inputs, counts)
        slope = np.concatenate([inputs.T @ (labels - p) / size - 1e-4 * model.weights,
                                ((seen - pairs) / size - 1e-2 * model.steps).ravel()])
        means, squares = 0.9 * means + 0.1 * slope, 0.99 * squares + 0.01 * slope ** 2
        move = 0.1 * means / (1 - 0.9 ** k) / (np.sqrt(squares / (1 - 0.99 ** k)) + 1e-8)
        model.weights += move[:-4]
        model.steps += move[-4:].reshape(2, 2)
    return model


def learn(docs: DataFrame, labels: DataFrame, allowed: Column, texts: int = TRAINING_TEXTS) -> LineModel | None:
    """A model fitted to ``texts`` labelled documents at most, among those for which ``allowed`` (a
    condition on doc_id) holds; None if there are none. Documents labelled twice count once."""
    marked = labels.where(allowed & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    some = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)

    def describe(batches):
        import pandas as pd

        for pdf in batches:
            for text, label in zip(pdf["text"], pdf["quality"]):
                features, _, counts = line_features([text])
                yield pd.DataFrame({"n": counts, "good": [int(label)], "features": [features.tobytes()]})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(some, "doc_id").select(
        "text", "quality").mapInPandas(describe, "n long, good int, features binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["n"], bytes(r["features"])))
    counts = np.array([r["n"] for r in rows])
    features = np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(counts.sum(), -1)
    return fit(with_neighbours(features, counts), counts, np.array([r["good"] for r in rows]))


def quality_scores(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Per row of ``docs``: doc_id, score (0 to 1, higher for better text) and predicted (1 from 0.5 on).

    Only the text counts. NULL counts as empty, which is a text of one empty line; repeated rows get
    equal scores; an empty table gives an empty result. Without a model every score is 0.5.
    """
    def score(batches):
        for pdf in batches:
            found = [np.full(len(pdf), 0.5)] if model is None else []
            for texts in pieces(pdf["text"].tolist()) if model else []:
                features, length, counts = line_features(texts)
                p, _ = marginals(model, with_neighbours(features, counts), counts)
                owner, weight = np.repeat(np.arange(len(texts)), counts), length + 1
                found.append(np.bincount(owner, p * weight) / np.bincount(owner, weight))
            scores = np.clip(np.concatenate(found), 0, 1) if found else np.empty(0)
            yield pdf[["doc_id"]].assign(score=scores, predicted=(scores >= 0.5).astype("int32"))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        score, f"doc_id {kind}, score double, predicted int")


def run_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learnt from labelled documents that are not held out."""
    docs = read_corpus(spark, tables, "documents")
    model = learn(docs, read_corpus(spark, tables, "labels"), ~held_out("doc_id"))
    return quality_scores(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
