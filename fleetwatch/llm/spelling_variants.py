"""Groups spelling variants: rare words one edit away from a much commoner word.

Words are cut into grams of variable length. A gram is lengthened while it is frequent, so a small
dictionary of frequent grams decides every cut. One edit can only change the grams around it; how many
at most is known for each word. So two words one edit apart share all other grams, at the same place or
one further, and it is enough to look up each word's rarest few. Words short enough that one edit may
change every gram are compared by what is left of them without one character.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST_GRAM, LONGEST_GRAM = 3, 8
#: The dictionary holds at most this many frequent grams, whatever the number of words.
DICTIONARY = 50_000
#: Distinct words that a Python task counts before it hands them on.
COUNTED = 500_000


def lower_runs(text: str) -> list[str]:
    """The runs of letters in ``text``, with A-Z in lower case."""
    return RUN.findall(text.encode("utf-8", "replace").lower().decode())


def word_counts(docs: DataFrame, shortest: int = 6, least: int = 5, text_col: str = "text") -> DataFrame:
    """Words (runs of Latin letters) of at least ``shortest`` characters that occur at least ``least``
    times in all texts together, with their number n. NULL texts have none."""
    def count(batches):
        seen: Counter = Counter()
        for pdf in batches:
            for text in pdf["text"]:
                seen.update(lower_runs(text))
                if len(seen) > COUNTED:
                    yield pd.DataFrame([x for x in seen.items() if len(x[0]) >= shortest], columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame([x for x in seen.items() if len(x[0]) >= shortest], columns=["word", "n"])

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_grams(words: DataFrame) -> set[str]:
    """The gram dictionary: grams that occur in more words than the pruning limit, which rises with the
    number of characters so that there are never more than ``DICTIONARY``."""
    size = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    limit = max(size * (LONGEST_GRAM - SHORTEST_GRAM) // DICTIONARY, 8)
    lengths = F.sequence(F.lit(SHORTEST_GRAM), F.lit(LONGEST_GRAM - 1))
    at = words.select("word", F.explode(lengths).alias("q")).where(F.char_length("word") >= F.col("q"))
    at = at.select("word", "q", F.explode(F.sequence(F.lit(1), F.char_length("word") - F.col("q") + 1)).alias("i"))
    grams = at.groupBy(F.substring("word", F.col("i"), F.col("q")).alias("gram")).count()
    return {r["gram"] for r in grams.where(F.col("count") > limit).collect()}


def cut(word: str, frequent: set[str]) -> tuple[list[str], int]:
    """The gram at each place of ``word``, and how many of them one edit can change at most."""
    end, grams = len(word), []
    steps = [0] * (end + 2)
    for i in range(end - SHORTEST_GRAM + 1):
        to = i + SHORTEST_GRAM
        while to < end and to - i < LONGEST_GRAM and word[i:to] in frequent:
            to += 1
        grams.append(word[i:to])
        # a frequent gram cut short by the word's end also changes when a letter is added there
        open_end = to == end and to - i < LONGEST_GRAM and word[i:to] in frequent
        steps[i] += 1
        steps[to + open_end] -= 1
    changed = most = 0
    for step in steps:
        changed += step
        most = max(most, changed)
    return grams, most


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (a, b) of the given distinct words (word, n) that one inserted, deleted or replaced
    character turns into each other, each pair once, with their numbers a_n and b_n."""
    frequent = frequent_grams(words)

    def postings(batches):
        for pdf in batches:
            out = []
            for word, n in zip(pdf["word"], pdf["n"]):
                grams, changed = cut(word, frequent)
                out += [(word, n, g, i, changed + 1, changed >= len(grams)) for i, g in enumerate(grams)] or [(word, n, "", 0, 1, True)]
            yield pd.DataFrame(out, columns=["word", "n", "gram", "place", "needed", "open"])

    lists = stored(words.mapInPandas(postings, "word string, n long, gram string, place int, needed int, open boolean"), "grams")
    weights = lists.groupBy("gram").agg(F.count("*").alias("weight"))
    rarest = F.sort_array(F.collect_list(F.struct("weight", "gram", "place")))
    chosen = lists.join(weights, "gram").groupBy("word", "n").agg(F.slice(rarest, 1, F.first("needed")).alias("g"))
    size = F.char_length("word")
    chosen = chosen.select("word", "n", size.alias("size"), F.explode("g").alias("g")).select("word", "n", "size", "g.gram", "g.place")
    # a longer word has the shared gram at the same place, or one further if the edit comes before it
    there = chosen.select(F.col("word").alias("b"), F.col("n").alias("b_n"), "gram", "size", "place")
    here = chosen.select(F.col("word").alias("a"), F.col("n").alias("a_n"), "gram", F.explode(F.array(
        F.struct("size", "place"), F.struct((F.col("size") + 1).alias("size"), "place"),
        F.struct((F.col("size") + 1).alias("size"), (F.col("place") + 1).alias("place")))).alias("at")).select("a", "a_n", "gram", "at.*")

    def one_edit(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        same = [left[k] == right[k] for k in keys]
        longer = F.char_length("a") < F.char_length("b")
        return left.join(right, [*same, longer | (F.col("a") < F.col("b")), F.levenshtein("a", "b", 1) == 1]).select("a", "a_n", "b", "b_n")

    by_gram = one_edit(here, there, ["gram", "size", "place"])
    short = lists.where("open").select("word", "n").distinct()
    less = short.select("word", "n", F.explode(F.sequence(F.lit(1), size)).alias("place")).withColumn(
        "rest", F.concat(F.expr("substring(word, 1, place - 1)"), F.expr("substring(word, place + 1)")))
    whole = short.select("word", "n", F.lit(0).alias("place"), F.col("word").alias("rest"))
    longer = less.withColumn("place", F.lit(0)).distinct()
    a, b = less.unionByName(whole), less.unionByName(longer)
    by_rest = one_edit(a.withColumnsRenamed({"word": "a", "n": "a_n"}), b.withColumnsRenamed({"word": "b", "n": "b_n"}), ["rest", "place"])
    return by_gram.unionByName(by_rest).distinct()


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Per word of ``words`` (word, n; each word once): word, form, root, n, n_near and form_n.

    n_near is the number of words one edit away. form is the commonest of them (ties: the first in
    code-point order) if it is at least ``ratio`` times as common, else NULL, and form_n its number. root
    is where the forms lead in the end: the word itself if it has none. Empty tables give empty results."""
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or two words could be each other's form")
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy(F.col("a").alias("word"), F.col("a_n").alias("n")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    enough = -F.col("best.less") >= ratio * F.col("n")
    best = stored(best.select("word", "n_near", F.when(enough, F.col("best.form")).alias("form"),
                              F.when(enough, -F.col("best.less")).alias("form_n")), "forms")
    steps = best.where("form is not null").select("word", F.col("form").alias("root"))
    reach, most = 1, words.agg(F.max("n")).first()[0] or 1
    while ratio ** reach <= most:  # a path of forms has at most log(most) steps, and each turn doubles what is followed
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        reach *= 2
    return (words.join(best, "word", "left").join(steps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
