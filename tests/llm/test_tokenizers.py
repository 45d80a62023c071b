"""The token counter and the piece encoder against the libraries whose results they must equal."""

import hashlib
import os
import struct

import pyarrow.parquet as pq
import pytest

from fleetwatch.llm.sentence_pieces import CharacterMap, PieceEncoder, encoded, read_model, round_trip
from fleetwatch.llm.token_counts import TokenCounter, token_counts

# made up for the tests
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "\n\n", "\n a", "a\n\nb \t c", "it's", " 's", "!'s", "we'll 're 'v 'Ve ''d''", "'",
       "x'", "12ab٣", "été ÉTÉ", "日本語　テスト", "🙂🙂 a🙂", "▁a▁▁b", "a\u0000b", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>",
       "<s> </s>", " x  y", "x" * 5000, "ﬁ ① Å", "a\r\nb", "###$$$ %%%", "‍́", "don't'll", " " * 700 + "z", "'re" * 300]


@pytest.fixture(scope="module")
def texts(data_root):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "documents.parquet"), columns=["text"])
    return ODD + [t or "" for t in table["text"].to_pylist()]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_counts_equal_the_library(texts, definition):
    counter = TokenCounter(definition)
    expected = [len(e.ids) for e in counter.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert counter(texts).tolist() == expected
    assert [int(counter([t])[0]) for t in ODD] == expected[: len(ODD)]


def test_token_count_rows(spark, definition):
    schema = "doc_id long, text string, n_tokens string"
    rows = token_counts(spark.createDataFrame([(1, None, "x"), (1, "a b", "x"), (None, "é", None)], schema), definition, 1)
    assert sorted(map(tuple, rows.collect()), key=str) == [(1, 0, 0, False), (1, 3, 2, True), (None, 2, 1, False)]
    assert token_counts(spark.createDataFrame([], schema), definition).count() == 0


def test_pieces_equal_the_library(texts):
    encoder = PieceEncoder(read_model())
    assert not encoder.map.units  # the model keeps characters, so the library's own offsets are those of the source
    for t, found in zip(texts, encoder.encode(texts)):
        whole = encoder.processor.encode(t, return_type="proto").pieces
        ids = [p.id for p in whole]
        assert found.ids == " ".join(map(str, ids)) and found.decoded == encoder.processor.decode(ids), t[:80]
        assert found.ends.tolist() == [p.end for p in whole], t[:80]
        assert [p[1] for p in encoder.pieces(t)] == [p.begin for p in whole], t[:80]


def test_pieces_of_replaced_characters_lead_to_the_source():
    encoder = PieceEncoder(read_model())
    # made up: a map that turns each ligature into two letters and leaves the rest
    encoder.map = type("Map", (), {"normalize": staticmethod(lambda t: (t.replace("ﬁ", "fi"), [
        at for c, at in zip(t, [len(t[:k].encode()) for k in range(len(t))])
        for at in ([at] * 2 if c == "ﬁ" else range(at, at + len(c.encode())))] + [len(t.encode())]))})
    text = "ﬁ é▁ﬁ  x"
    ends = encoder.encode([text])[0].ends.tolist()
    assert ends == sorted(ends) and ends[-1] == len(text.encode()) and {3, 6, 12} <= set(ends)


def test_character_map_replaces_the_longest_prefix():
    # a trie built by hand: "a" -> "x", "ab" -> "yz"; unit: label | leaf flag | offset
    units = [0] * 1024
    def offset(node, to):
        return (node ^ to) << 10
    units[0] = offset(0, 256)
    a = 256 ^ ord("a")
    units[a] = ord("a") | 1 << 8 | offset(a, 512)
    units[512] = 1 << 31 | 0
    b = 512 ^ ord("b")
    units[b] = ord("b") | 1 << 8 | offset(b, 768)
    units[768] = 1 << 31 | 2
    compiled = struct.pack("<I", 4096) + struct.pack("<1024I", *units) + b"x\0yz\0"
    assert CharacterMap(compiled).normalize("éabac") == ("éyzxc", [0, 1, 2, 2, 4, 5, 6])
    assert CharacterMap(b"").normalize("ab") == ("ab", None)


def test_round_trip_rows(spark):
    schema = "doc_id long, text string, n_tokens string"
    docs = spark.createDataFrame([(1, None, "x"), (2, "a b", "x"), (2, "a b", "x")], schema)
    rows = round_trip(docs, read_model()).orderBy("doc_id").collect()
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    ends = hashlib.sha256(struct.pack("<2q", 1, 3)).hexdigest()
    assert [tuple(r) for r in rows] == [(1, 1, digest("2"), digest(""), digest("")), *[(2, 3, digest("264 287 2"), digest("a b"), ends)] * 2]
    assert encoded(docs, read_model()).where("doc_id = 1").first()["pieces"] == []
    assert round_trip(spark.createDataFrame([], schema), read_model()).count() == 0
