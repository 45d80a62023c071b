"""Token counts by a finite-state transducer compiled from a byte-level BPE tokenizer.

A small deterministic automaton over character classes finds where each word of the tokenizer's
split pattern begins; a transition that begins a word emits that word's number of tokens. Texts are
cut into chunks that run side by side from every state. A prefix scan composes the chunks' state
maps, which gives each chunk the state it really starts in.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import pieces, read_corpus

#: Character classes: white space before other white space or the end; a last space, and another last
#: white-space character, before a visible one; letter; number; other; an apostrophe that begins a
#: contraction of one or two letters; the end of a text.
INNER, SPACE, WHITE, LETTER, NUMBER, OTHER, SHORT, LONG, END = range(9)
#: States: nothing open; in white space; after a space that belongs to the next word; in letters,
#: numbers or other characters; one or two letters before the end of a contraction.
OPEN, IN_WHITE, AFTER_SPACE, IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_MORE, TWO_MORE = range(8)
STATES = 8
CHUNK = 256
#: Counts remembered in a Python process; beyond that it starts afresh.
MEMORY = 2_000_000
STOP = 0x110000


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "begins a word", for state * 16 + class."""
    step, begins = np.zeros(STATES * 16, np.uint8), np.zeros(STATES * 16, bool)
    for state in range(STATES):
        for kind in range(9):
            if state in (ONE_MORE, TWO_MORE) and kind != END:
                to, new = (OPEN if state == ONE_MORE else ONE_MORE), False
            elif kind in (SHORT, LONG):
                joins = state in (IN_OTHER, AFTER_SPACE)
                to, new = (IN_OTHER, False) if joins else ((ONE_MORE if kind == SHORT else TWO_MORE), True)
            elif kind == INNER:
                to, new = IN_WHITE, state != IN_WHITE
            elif kind in (SPACE, WHITE, END):
                to, new = (AFTER_SPACE if kind == SPACE else OPEN), True
            else:
                to = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER}[kind]
                new = state not in (to, AFTER_SPACE)
            step[state * 16 + kind], begins[state * 16 + kind] = to, new
    return step, begins


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions at which a word begins in a sequence of classes."""
    step, begins = transducer()
    n = -(-len(kinds) // CHUNK)
    grid = np.full(n * CHUNK, END, np.uint8)
    grid[: len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(n, CHUNK).T)
    maps = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], n, axis=1)
    for row in grid:
        maps = step[(maps << 4) | row]
    shift = 1
    while shift < n:  # maps[:, k] becomes the composition of all chunks up to k
        maps[:, shift:] = np.take_along_axis(maps[:, shift:], maps[:, :-shift], axis=0)
        shift *= 2
    state = np.concatenate([[OPEN], maps[OPEN, :-1]]).astype(np.uint8)
    out = np.empty((CHUNK, n), bool)
    for k, row in enumerate(grid):
        at = (state << 4) | row
        out[k], state = begins[at], step[at]
    return np.flatnonzero(out.T.reshape(-1)[: len(kinds)])


class TokenCounter:
    """Counts the tokens of texts as the tokenizers library gives them for ``definition``, the JSON
    text of a byte-level BPE tokenizer without normaliser or prefix space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = np.full(STOP + 1, 255, np.uint8)
        self.kinds[STOP] = END
        self.powers = np.full(256, 0x9E3779B97F4A7C15, np.uint64).cumprod(dtype=np.uint64)
        self.counts: dict[int, int] = {}

    def _classes(self, chars: np.ndarray) -> np.ndarray:
        """Classes of single characters, asking the tokenizer about those not seen before."""
        kinds = self.kinds[chars]
        if (kinds == 255).any():
            split = lambda text: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
            for c in np.unique(chars[kinds == 255]):
                x = chr(c)
                self.kinds[c] = (SPACE if x == " " else LETTER if split("a" + x) == 1 else NUMBER if split("1" + x) == 1
                                 else OTHER if split("!" + x) == 1 else WHITE)
            kinds = self.kinds[chars]
        white = (kinds == SPACE) | (kinds == WHITE)
        follows = np.append(white[1:] | (kinds[1:] == END), True)
        kinds[white & follows] = INNER
        quote = np.flatnonzero(chars == ord("'"))
        if len(quote):
            padded = np.append(chars, [STOP, STOP])
            a, b = padded[quote + 1], padded[quote + 2]
            two = np.zeros(len(quote), bool)
            for x, y in ("re", "ve", "ll"):
                two |= (a == ord(x)) & (b == ord(y))
            kinds[quote[np.isin(a, [ord(x) for x in "stmd"])]] = SHORT
            kinds[quote[two]] = LONG
        return kinds

    def _hashes(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each word, from 64-bit sums over mixed characters and their places."""
        lengths = ends - starts
        place = np.arange(len(chars)) - np.repeat(starts, lengths)
        mixed = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        mixed *= self.powers[place & 255] + place.astype(np.uint64) // np.uint64(256) * np.uint64(2)
        mixed ^= mixed >> np.uint64(29)
        return np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), starts)

    def __call__(self, texts: list[str]) -> np.ndarray:
        owner, parts, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = [text]
            for s in self.special:
                if s in text:
                    pieces = [y for x in pieces for y in x.split(s)]
            extra[i] = len(pieces) - 1
            owner += [i] * len(pieces)
            parts += pieces
        whole = "\0".join([*parts, ""])
        joined = np.frombuffer(whole.encode("utf-32-le", "replace"), np.uint32).copy()
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        joined[ends] = STOP
        starts = word_starts(self._classes(joined))
        stops = np.append(starts[1:], len(joined))
        word = joined[starts] != STOP
        hashes = self._hashes(joined, starts, stops)[word]
        starts, stops = starts[word], stops[word]
        known, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.counts) > MEMORY:
            self.counts.clear()
        keys = known.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.counts]
        if new:
            words = [whole[a:b] for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist())]
            for k, e in zip(new, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
                self.counts[keys[k]] = len(e)
        each = np.fromiter((self.counts[h] for h in keys), np.int64, len(keys))[which]
        part = np.searchsorted(ends, starts)
        return extra + np.bincount(np.asarray(owner)[part], each, len(texts)).astype(np.int64)


def token_counts(docs: DataFrame, definition: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``).

    ``definition`` is the tokenizer's JSON text. NULL counts as an empty text with no tokens; special
    strings inside a text are one token each; an empty table gives an empty result.
    """
    def count(batches):
        counter = TokenCounter(definition)
        for pdf in batches:
            counts = [counter(p) for p in pieces(pdf["text"].tolist())]
            yield pdf[["doc_id", "n_bytes"]].assign(n_tokens=np.concatenate(counts) if counts else [])

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizer`` defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return token_counts(read_corpus(spark, tables, "documents"), f.read())
