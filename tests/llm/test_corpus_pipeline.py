"""Stages of the corpus pipeline on odd rows."""

import pytest

from corpus_pipeline import STAGES, drop_exact_copies, drop_near_copies, keep_known_languages, mix, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("lang", [None, "en"])
def test_only_texts_without_letters_have_no_language(spark, lang):
    # made up: ids that are NULL, repeated or beyond 2 ** 53, with and without labels to learn from
    rows = [(k, f"Some plain words, number {k}.", lang, "a", None) for k in range(8)]
    rows += [(None, "No id here.", None, "b", 2 ** 60 + 1), (2 ** 60 + 1, "É", None, None, 1), (3, "Same id.", None, "c", 8)]
    bad = [(20, None, lang, "a", 0), (21, "", lang, "a", 0), (3, "12 + 3 = 15!", lang, "a", 12), (None, " ", None, "a", 1)]
    docs = spark.createDataFrame(rows + bad, SCHEMA).coalesce(1)
    kept = keep_known_languages(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows))


def passage(name, n):
    return " ".join(f"{name}{k}" for k in range(n))


def test_stages_lose_no_text_and_keep_every_column(spark):
    # made up: ids that two texts share or that are NULL, and names that need quotes or that stages use themselves
    schema = "doc_id long, text string, lang string, source string, n_chars long, `a b` int, `c.d` int, row_key int, _n int, place int, id int"
    texts = [(1, passage("p", 40)), (1, passage("q", 40)), (2, passage("P", 40)), (None, passage("Q", 40)), (3, passage("p", 39)),
             (None, passage("r", 50)), (None, passage("r", 49)), (5, passage("s", 60)), (4, passage("s", 60)), (6, None), (7, "12")]
    docs = spark.createDataFrame([(i, t, "en", "a", k, k, k, k, k, k, k) for k, (i, t) in enumerate(texts)], schema)

    def left(stage, docs):
        kept = stage(spark, docs, "")
        assert kept.schema.simpleString() == docs.schema.simpleString()
        rows = kept.collect()
        assert all(len(set(r[4:])) == 1 and r["text"] == texts[r["n_chars"]][1] for r in rows)
        return sorted(r["n_chars"] for r in rows)

    assert left(keep_known_languages, docs) == list(range(9))
    assert left(drop_exact_copies, docs) == [1, 2, 4, 5, 6, 7, 9, 10]
    near = left(drop_near_copies, docs)
    assert len(near) == 6 and near[:2] == [0, 1] and near[2] in (5, 6) and near[3:] == [8, 9, 10]
    assert set(left(mix, docs)) <= set(range(11))
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_whole_pipeline(spark, scratch):
    # made up: ten texts, each three times with other letter cases or one more word
    rows = [(3 * k + c, [passage(f"x{k}y", 60), passage(f"X{k}y", 60), passage(f"x{k}y", 61)][c], "en", f"s{k % 2}", 0)
            for k in range(10) for c in range(3)]
    spark.createDataFrame([*rows, (99, None, None, None, None)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    out = run(spark, scratch).collect()
    assert out and len({r["doc_id"] // 3 for r in out}) == len({r["doc_id"] for r in out}) and all(r["doc_id"] < 30 for r in out)
    assert all(r["n_tokens"] > 60 for r in out)
