"""Licence notices in texts: exact phrases, and blocks that hold most words of a known notice."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import ascii_lower, read_corpus, stored

#: What separates words, once A-Z are in lower case.
BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences of common notices, and the label of each. Those that several licences share nearly word for
#: word, such as the disclaimer of warranties, are left out.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability "
    "whether in an action of contract tort or otherwise arising from out of or in connection with the software "
    "or the use or other dealings in the software": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is "
    "distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license": "gpl",
    "this program is distributed in the hope that it will be useful but without any warranty without even the "
    "implied warranty of merchantability or fitness for a particular purpose": "gpl",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "you must give appropriate credit provide a link to the license and indicate if changes were made": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission": "bsd",
    "in no event shall the copyright holder or contributors be liable for any direct indirect incidental special "
    "exemplary or consequential damages including but not limited to procurement of substitute goods or services": "bsd",
}
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8
#: Blocks begin every STEP words and are twice as long, so that each notice is whole in one.
STEP = max(len(n.split()) for n in NOTICES)
BLOCK = 2 * STEP
#: Words too common to tell a notice from other text.
COMMON = set("a all an and any are as at be but by can for from if in is it its may no not of on or other out "
             "that the this to under use will with without you".split())


def _need(notice: list[str]) -> int:
    return ceil(CONTAINMENT * len(notice))


def _places(words: Column, phrase: str, label: str) -> Column:
    """Where the phrase's words stand consecutively, as structs of start and label."""
    parts = phrase.split()
    same = F.array(*map(F.lit, parts))
    starts = F.filter(F.transform(words, lambda w, i: F.when(
        (w == parts[0]) & (F.slice(words, i + 1, len(parts)) == same), i)), lambda i: i.isNotNull())
    found = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
    none = F.array().cast("array<struct<start: bigint, label: string>>")
    return F.when(F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1]), found).otherwise(none)


def matching_blocks(blocks: DataFrame, notices: dict[str, str]) -> DataFrame:
    """Blocks (columns row, block and tokens, an array of distinct words) that hold at least CONTAINMENT of a
    notice's distinct words: row, label and share.

    An exact set-similarity join: words are ordered by how many blocks have them, rarest first. A
    block that holds enough of a notice must hold one of its first words, as many as the notice can
    miss plus one. Lengths and the words' places bound how many more can follow."""
    vocabulary = sorted({w for n in notices for w in n.split()})
    # as many rows as the notices have words
    seen = {r[0]: r[1] for r in blocks.select(F.explode("tokens").alias("w")).groupBy("w").count().collect()}
    ranked = sorted(vocabulary, key=lambda w: (seen.get(w, 0), w))
    rows = []
    for notice, label in notices.items():
        own = [w for w in ranked if w in set(notice.split())]
        need = _need(own)
        rows += [(w, own, label, need, len(own) - i) for i, w in enumerate(own[: len(own) - need + 1])]
    prefixes = blocks.sparkSession.createDataFrame(rows, "word string, notice array<string>, label string, need int, follow int")
    ordered = blocks.select("row", "block", F.array_intersect(F.array(*map(F.lit, ranked)), "tokens").alias("tokens"))
    first = ordered.select("*", F.posexplode("tokens").alias("at", "word")).join(F.broadcast(prefixes), "word").where(
        F.least("follow", F.size("tokens") - F.col("at")) >= F.col("need"))
    held = F.size(F.array_intersect("tokens", "notice"))
    return first.where(held >= F.col("need")).select("row", "label", (held / F.size("notice")).alias("share"))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_base (places of the PHRASES), first_word and last_word (where
    the first and last place start, counted in words; else NULL), base_labels, labels (with those of
    similar notices; both sorted and joined by commas, or empty) and score: 1 with a phrase, else the
    largest share of a notice's words found in a block, 0 without a match.

    NULL counts as an empty text. Repeated rows are scanned one by one. An empty table gives an empty
    result."""
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    words = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                        F.array_remove(F.split(text, BETWEEN), "").alias("w"))
    sets = [set(n.split()) for n in NOTICES]
    array = lambda some: F.array(*map(F.lit, sorted(some)))
    vocabulary, telling = set().union(*sets), array(set().union(*sets) - COMMON)
    # a block with enough of a notice has this many telling words, even if it has all of the common ones
    least = min(_need(sorted(n)) - len(n & COMMON) for n in sets)
    enough = lambda some: F.size(F.array_intersect(some, telling)) >= least
    starts = F.sequence(F.lit(1), F.greatest(F.size("w"), F.lit(1)), F.lit(STEP))
    blocks = F.when(enough("w"), F.filter(F.transform(starts, lambda i: F.array_intersect(
        array(vocabulary), F.slice("w", i, BLOCK))), enough))
    found = stored(words.select(
        "doc_id", "row", F.size("w").cast("long").alias("n_words"),
        F.concat(*[_places(F.col("w"), p, label) for p, label in PHRASES.items()]).alias("base"),
        blocks.alias("blocks")), "licence-blocks")
    similar = matching_blocks(found.select("row", F.posexplode("blocks").alias("block", "tokens")), NOTICES).groupBy(
        "row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    base = F.transform("base", lambda b: b["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    place = lambda best: best(F.transform("base", lambda b: b["start"]))
    return found.join(similar, "row", "left").select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), place(F.array_min).alias("first_word"),
        place(F.array_max).alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def run_scan_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licences(read_corpus(spark, tables, "documents"))
