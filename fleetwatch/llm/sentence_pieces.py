"""SentencePiece encoding that keeps track of the source text, and decoding.

Normalisation replaces the longest prefix found in the model's compiled character map, again and
again, and notes for each resulting byte where in the source it comes from. The normalised text
falls into words that no piece of the vocabulary crosses, so each distinct word is encoded once.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import pieces, read_corpus

#: A run of spaces and what follows up to the next.
WORD = re.compile(" +[^ ]*")
#: Words remembered in a Python process; beyond that it starts afresh.
MEMORY = 1_000_000


class CharacterMap:
    """The model's normalisation rules: a double-array trie from UTF-8 prefixes to replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches at ``at``."""
        found, node = None, 0
        unit = self.units[0]
        node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
        for k in range(at, len(text)):
            node ^= text[k]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & ((1 << 31) | 0xFF) != text[k]:
                break
            node ^= (unit >> 10) << ((unit & (1 << 9)) >> 6)
            if (unit >> 8) & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = k + 1 - at, self.replacements[start: self.replacements.index(b"\0", start)]
        return found

    def normalize(self, text: str) -> tuple[str, list[int] | None]:
        """The normalised text and, for each of its UTF-8 bytes and its end, the source byte it comes
        from (None: the text is unchanged)."""
        if not self.units:
            return text, None
        raw, out, source, at = text.encode("utf-8"), bytearray(), [], 0
        while at < len(raw):
            found = self.longest(raw, at)
            if found:
                length, new = found
            else:
                length = 1 + sum(raw[at] >= x for x in (0xC0, 0xE0, 0xF0))
                new = raw[at: at + length]
            out += new
            source += [at] * len(new) if found else range(at, at + length)
            at += length
        return out.decode("utf-8"), [*source, len(raw)]


@dataclass
class Encoded:
    """A text's pieces: their ids, joined by spaces; for each the byte of the source where it ends and the
    next one begins; and the text that the ids decode to."""

    ids: str
    ends: np.ndarray
    decoded: str


class PieceEncoder:
    """Encodes and decodes with one model (``model``: the file's bytes)."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = spec.normalizer_spec
        if not norm.add_dummy_prefix or norm.remove_extra_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must add a prefix space and keep white space as it is")
        if any("▁" in p.piece.lstrip("▁") for p in spec.pieces):
            raise ValueError("the model has pieces that go beyond a word")
        self.map = CharacterMap(norm.precompiled_charsmap)
        norm.name, norm.precompiled_charsmap = "identity", b""
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        # bytes that a piece covers; too many for one whose text is not what it covers
        other = {spec.trainer_spec.unk_id} | {k for k, p in enumerate(spec.pieces) if p.type == p.BYTE}
        self.sizes = np.array([1 << 30 if k in other else len(p.piece.replace("▁", " ").encode("utf-8")) for k, p in enumerate(spec.pieces)], np.int64)
        self.words: dict[str, tuple[str, str, bytes, int, int]] = {}

    def _split(self, text: str) -> tuple[list[str], np.ndarray | None]:
        """The words of the normalised text, which single spaces part, and the source byte of each of its
        bytes and of its end (None: the text is unchanged)."""
        text, source = self.map.normalize(text)
        source = None if source is None else np.array(source)
        if "▁" in text:  # stands for a space, but is longer
            raw = np.frombuffer(text.encode("utf-8") + b"\0\0\0", np.uint8)
            mark = np.flatnonzero((raw[:-2] == 0xE2) & (raw[1:-1] == 0x96) & (raw[2:] == 0x81))
            places = np.delete(np.arange(len(raw) - 2), np.concatenate([mark + 1, mark + 2]))
            source = places if source is None else source[places]
            text = text.replace("▁", " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [w[1:] for w in WORD.findall(" " + text)], source
        return text.split(" ") if text else [], source

    def _learn(self, words: set[str]) -> None:
        """Remembers of each new word its ids, what they decode to, where its pieces end, their number and its bytes."""
        known = self.words
        if len(known) > MEMORY:
            known.clear()
        new = [w for w in words if w not in known]
        if not new:
            return
        # "" stands for the last of a text's spaces
        ids = [x or [self.plain.piece_to_id("▁")] for x in self.plain.encode(new, num_threads=1)]
        ends = np.cumsum(self.sizes[np.fromiter(chain.from_iterable(ids), np.int64)])
        at = before = 0
        for w, x, decoded in zip(new, ids, self.processor.decode(ids, num_threads=1)):
            own, size = ends[at: at + len(x)] - before - 1, len(w.encode("utf-8"))
            at, before = at + len(x), int(ends[at + len(x) - 1])
            if own[-1] != size:  # pieces that stand for unknown characters or single bytes
                own = np.array([p.end for p in self.plain.encode(w, return_type="proto").pieces], np.int64)
            known[w] = " ".join(map(str, x)), decoded, own.tobytes(), len(x), size

    def encode(self, texts: list[str]) -> list[Encoded]:
        """The pieces of each text, in order. The first begins at byte 0."""
        split = [self._split(t) for t in texts]
        self._learn({w for words, _ in split for w in words})
        out = []
        for words, source in split:
            ids, decoded, ends, counts, sizes = zip(*map(self.words.__getitem__, words)) if words else ((),) * 5
            begins = np.cumsum(np.array((0, *sizes), np.int64) + 1)[:-1] - 1
            places = np.frombuffer(b"".join(ends), np.int64) + np.repeat(begins, np.array(counts, np.int64))
            out.append(Encoded(" ".join(ids), places if source is None else source[places], " ".join(decoded)))
        return out

    def pieces(self, text: str) -> list[tuple[int, int, int]]:
        """Id, first byte and end in the UTF-8 source of each piece. The prefix space covers nothing."""
        found = self.encode([text])[0]
        ends = found.ends.tolist()
        return list(zip(map(int, found.ids.split()), [0, *ends], ends))


def encoded(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id and pieces, an array of (id, start, end) with the bytes of the source
    text that each piece covers. NULL and empty texts have no pieces; other columns are ignored."""
    def encode(batches):
        encoder = PieceEncoder(model)
        for pdf in batches:
            found = [[dict(zip(("id", "start", "end"), p)) for p in encoder.pieces(t)] for t in pdf["text"]]
            yield pdf[["doc_id"]].assign(pieces=found)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        encode, f"doc_id {kind}, pieces array<struct<id int, start int, end int>>")


def round_trip(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces),
    decoded_sha256 (of the text that they decode to) and ends_sha256 (of the bytes of the source where the
    pieces end, as little-endian 64-bit numbers). An end id, which covers nothing, closes every text, so
    NULL and empty texts have one id; an empty table gives an empty result."""
    def encode(batches):
        encoder = PieceEncoder(model)
        end = str(encoder.processor.eos_id())
        digest = lambda x: hashlib.sha256(x).hexdigest()
        for pdf in batches:
            rows = []
            for texts in pieces(pdf["text"].tolist()):
                for e in encoder.encode(texts):
                    ids = f"{e.ids} {end}" if e.ids else end
                    rows.append((len(e.ends) + 1, digest(ids.encode()), digest(e.decoded.encode("utf-8")), digest(e.ends.astype("<i8").tobytes())))
            counts, ids, decoded, ends = zip(*rows) if rows else ((),) * 4
            yield pdf[["doc_id"]].assign(n_tokens=counts, ids_sha256=ids, decoded_sha256=decoded, ends_sha256=ends)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        encode, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, ends_sha256 string")


def read_model(path: str | None = None) -> bytes:
    """A model file; by default piece_bpe_32k.model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def run_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded and decoded."""
    return round_trip(read_corpus(spark, tables, "documents"), read_model())
