"""The corpus operators on small made-up tables with odd rows, against plain versions of their rules."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetwatch.llm.components import components
from fleetwatch.llm.exact_dedup import exact_duplicates
from fleetwatch.llm.language_id import language_shares, learn
from fleetwatch.llm.licence_scan import BLOCK, CONTAINMENT, NOTICES, PHRASES, STEP, scan_licences
from fleetwatch.llm.near_duplicates import near_duplicates
from fleetwatch.llm.passage_dedup import remove_repeated_passages
from fleetwatch.llm.quality import learn as learn_quality
from fleetwatch.llm.quality import quality_scores
from fleetwatch.llm.simhash import fingerprints, within_radius
from fleetwatch.llm.source_mixing import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, row string, node string"


def words(start, n, salt=""):
    return " ".join(f"w{salt}{k}" for k in range(start, start + n))


@pytest.fixture(scope="module")
def docs(spark):
    # made up: NULL, empty and blank texts, a repeated row, case variants, near copies and a long text
    texts = [None, "", " \n ", "One two.", "ONE two.", "É", "é", words(0, 40), words(1, 40), words(0, 400, "x"),
             words(4, 400, "x"), words(900, 30000), "a b", "MIT license\nand GNU general\npublic license"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "s" + str(i % 3), "r", "n") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


def test_exact_duplicates(docs, spark):
    rows = {}
    for r in exact_duplicates(docs).collect():
        rows.setdefault(r["doc_id"], []).append(r)
    assert {r["keep_id"] for i in (0, 1) for r in rows[i]} == {1}
    assert {r["keep_id"] for i in (3, 4) for r in rows[i]} == {4} and rows[3][0]["group_size"] == 3
    assert rows[5][0]["kept"] and rows[6][0]["kept"]
    assert sum(r["kept"] for x in rows.values() for r in x) == 12
    assert exact_duplicates(docs, keep="smallest").where("doc_id = 3 and kept").count() == 1
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates(docs, spark):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found[0] == (0, 0) and found[2] == (0, 2) and found[12] == (1, 12)
    assert found[4] == (1, 3) and found[8] == (36, 7) and found[10] == (396, 9)
    assert found[11] == (29996, 11)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components(spark):
    # a chain in mixed order, a star around its largest node, a repeated link, a loop and a lone self-link
    chain = [0, 7, 3, 9, 1, 8, 2, 6, 4, 5]
    links = [*zip(chain, chain[1:]), *((30, k) for k in range(20, 30)), (41, 40), (40, 41), (50, 51), (51, 52), (52, 50), (60, 60)]
    found = [tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()]
    expected = {**{k: 0 for k in chain}, **{k: 20 for k in range(20, 31)}, 40: 40, 41: 40, 50: 50, 51: 50, 52: 50}
    assert len(found) == len(expected) and dict(found) == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_and_their_search(docs, spark):
    prints = fingerprints(docs)
    rows = {r["doc_id"]: (r["f0"], r["f1"]) for r in prints.collect()}
    assert rows[0] == rows[1] == rows[2] == (0, 0) and rows[3] == rows[4] and len(rows) == 14
    made = spark.createDataFrame([(1 << k, 5 << m) for k in range(0, 60, 7) for m in range(0, 60, 11)] + [(0, 0), (-1, -1)], "f0 long, f1 long")
    bits = lambda a, b: sum(((x ^ y) & (2 ** 64 - 1)).bit_count() for x, y in zip(a, b))
    all_rows = [tuple(r) for r in made.collect()]
    expected = {(*a, *b) for a in all_rows for b in all_rows if bits(a, b) <= 3}
    assert {tuple(r) for r in within_radius(made, made, 3).collect()} == expected


def test_repeated_passages_go(spark):
    passage = " ".join(f"Sentence number {k} says something of its own." for k in range(12))
    rows = [(1, "Start here. " + passage + " End of one.", None), (2, "Éarlier words. " + passage + " Later words.", None),
            (3, None, None), (4, "Short. Text.", None), (5, "", None)]
    out = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, start string")).collect()}
    assert out[1]["text"] == rows[0][1] and out[4]["text"] == "Short. Text." and out[3]["text"] is None
    assert re.sub(" +", " ", out[2]["text"]) == "Éarlier words. Later words." and len(out[2]["removed"]) == 1


def test_the_last_sentence_of_a_repeated_passage_goes(spark):
    sizes = (10, 10, 10, 5)
    passage = " ".join(words(0, n, f"s{k}n") + "." for k, n in enumerate(sizes))
    rows = [(1, f"One begins. {passage} One ends."), (2, f"Two begins. {passage} Two ends.")]
    out = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2").first()
    assert out["text"].split() == ["Two", "begins.", "Two", "ends."]


def test_repeated_passages_without_marks_go_at_any_offset(spark):
    # made up: one passage of 51 words after 0 to 24 others, and one word again and again
    passage = words(0, 51, "p")
    rows = [(0, words(0, 7, "first") + " " + passage + " " + words(7, 9, "first"))]
    rows += [(k + 1, f"{words(0, k, f'{k}a')} {passage} {words(0, 24 - k, f'{k}b')}") for k in range(25)]
    rows += [(99, " ".join(["la"] * 200))]
    out = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0]["text"] == rows[0][1]
    for k in range(25):
        left = out[k + 1]["text"].split()
        assert sum(w.startswith("wp") for w in left) <= 21 and sum(not w.startswith("wp") for w in left) == 24
    assert out[99]["text"].split() == ["la"] * 30


def test_licences(docs, spark):
    r = scan_licences(docs).where("doc_id = 13").first()
    assert tuple(r)[1:7] == (7, 2, 0, 3, "gpl,mit", "gpl,mit")
    notice = next(n for n, label in NOTICES.items() if label == "bsd")
    text = "x " * 100 + notice.replace("source", "any") + " y" * 50
    r = scan_licences(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert r[0]["labels"] == "bsd" and r[0]["n_base"] == 0 and 0.8 <= r[0]["score"] < 1
    assert tuple(r[1]) == (2, 0, 0, None, None, "", "", 0.0)


def test_licences_equal_a_plain_scan(spark):
    # made up: stretches of notices with some words lost, among other words, at random places
    rng = random.Random(5)
    other = "the of and software copy license a to use in plain word text more any is or".split()
    texts = []
    for k in range(120):
        parts = []
        for notice in rng.sample(sorted(NOTICES), rng.randrange(3)):
            parts += [rng.choice(other) for _ in range(rng.randrange(150))]
            parts += [w for w in notice.split() if rng.random() > rng.choice((0, 0.1, 0.25))]
        parts += rng.choice(([], ["MIT", "License"], ["cc", "by", "cc", "by"])) + [rng.choice(other) for _ in range(rng.randrange(90))]
        texts.append(rng.choice((" ", ", ", "\n")).join(parts).capitalize())
    found = {r["doc_id"]: tuple(r)[1:] for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    similar = 0
    for k, text in enumerate(texts):
        own = [w for w in re.split("[^a-z0-9]+", text.lower()) if w]
        base = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i: i + len(phrase.split())] == phrase.split()]
        shares = [(len(set(n.split()) & set(own[i: i + BLOCK])) / len(set(n.split())), label)
                  for n, label in NOTICES.items() for i in range(0, len(own), STEP)]
        more = [x for x in shares if x[0] >= CONTAINMENT]
        places, labels = [i for i, _ in base], {x for _, x in base}
        assert found[k][:6] == (len(own), len(base), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
                                ",".join(sorted(labels | {x for _, x in more}))), text
        assert found[k][6] == pytest.approx(1 if base else max(more, default=(0,))[0])
        similar += bool(more)
    assert 30 < similar < 110


def test_no_notice_is_taken_for_that_of_another_licence(spark):
    whole = {label: " ".join(n for n, x in NOTICES.items() if x == label) for label in set(NOTICES.values())}
    warranty = (" the software is provided as is without warranty of any kind express or implied including but not limited to the "
                "warranties of merchantability fitness for a particular purpose and noninfringement")
    rows = [(label, text + warranty) for label, text in whole.items()]
    found = scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == 5 and all(r["labels"] == r["doc_id"] for r in found), found


def test_mixing_reaches_its_weights(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                     F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = mix_sources(rows, {"small": 1, "large": 1})
    counts = {r[0]: r[1] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] - 10000) < 500 and abs(counts["large"] - 10000) < 500
    assert mixed.exceptAll(mix_sources(rows.repartition(5), {"small": 1, "large": 1})).count() == 0


def test_models_see_text_only(docs, spark):
    fr = spark.range(60).selectExpr("id doc_id", "if(id % 2 = 0, 'the cat and the dog', 'le chat et le chien') text",
                                    "if(id % 2 = 0, 'en', 'fr') lang", "'a' source")
    found = {r["doc_id"]: r["lang_pred"] for r in language_shares(fr, learn(fr)).collect()}
    assert all(v == ("en" if k % 2 == 0 else "fr") for k, v in found.items())
    odd = {r["doc_id"]: r["lang_pred"] for r in language_shares(docs, learn(fr)).collect()}
    assert odd[0] == odd[1] == odd[2] == "und"
    labels = fr.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    noisy = fr.withColumn("text", F.when(F.col("doc_id") % 2 == 0, "### $$$ %%%\n!!! ###").otherwise("A calm line.\nAnother one."))
    scores = {r["doc_id"]: r["predicted"] for r in quality_scores(noisy, learn_quality(noisy, labels, F.lit(True))).collect()}
    assert all(v == k % 2 for k, v in scores.items())
    assert quality_scores(docs, None).count() == 15
