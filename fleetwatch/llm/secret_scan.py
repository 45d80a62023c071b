"""Finds credentials in texts: known forms by pattern, unknown ones by how badly a tokenizer packs them.

Words and names are made of pieces that a tokenizer knows, so a token holds several characters. Random
strings have no such pieces: their tokens hold hardly more than one. Digests and identifiers are just as
random but public, so strings of their known shapes are left out.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import read_corpus

KINDS = ["assign", "access", "hex", "random"]
NAMES = (b"password", b"passwd", b"secret", b"token", b"api")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
#: Every access key and long hexadecimal number lies in such a run.
RUN = re.compile("[A-Za-z0-9+/_=.-]{16,}")
#: A candidate for the token test has letters and digits.
CANDIDATE = re.compile("(?=[^0-9.]*[0-9])(?=[^A-Za-z.]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: MD5, SHA-1, SHA-2 and Git digests in hexadecimal; UUIDs; dates and times.
PUBLIC = re.compile(r"""
    (?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}
    |[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}
    |[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-][0-9]{2}.*)""", re.I | re.X)
#: The split pattern of the tokenizer.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are tokenized at once.
PART = 512


class SecretScanner:
    """Finds spans (start, kind, end) in texts; ``ranks`` is the text of a tiktoken vocabulary file and
    ``ratio`` the number of characters a token below which a string counts as random."""

    def __init__(self, ranks: bytes, ratio: float):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.tokens = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens={})
        self.ratio = ratio

    def is_random(self, run: str) -> bool:
        if PUBLIC.fullmatch(run):
            return False
        return len(run) < self.ratio * sum(len(self.tokens.encode_ordinary(run[i: i + PART])) for i in range(0, len(run), PART))

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Start, number of the kind in ``KINDS``, and end of each find, in order."""
        found, lower = [], text.encode("utf-8", "replace").lower()
        if any(name in lower for name in NAMES):
            found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        others = []
        for run in RUN.finditer(text):
            for kind, pattern in ((1, ACCESS), (2, HEX)):
                found += [(run.start() + m.start(), kind, run.start() + m.end()) for m in pattern.finditer(run[0])]
            others += [(run.start() + m.start(), 3, run.start() + m.end()) for m in CANDIDATE.finditer(run[0]) if self.is_random(m[0])]
        found.sort()
        at, reach, new = 0, 0, []
        for start, kind, end in others:  # those that touch no known secret
            while at < len(found) and found[at][0] < end:
                reach = max(reach, found[at][2])
                at += 1
            if reach <= start:
                new.append((start, kind, end))
        return sorted(found + new)


def scan_secrets(docs: DataFrame, ranks: bytes, ratio: float = 1.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_assign, n_access, n_hex, base_sha256, spans and n_random.

    Kinds: assign, a value given to a password, secret, token or API key; access, an access key id; hex, a
    hexadecimal number of 24 digits or more; random, any other run of 16 letters, digits and ``+/_=-`` or
    more with fewer than ``ratio`` characters a token, unless it is a digest, UUID or date or touches a find of another
    kind. ``spans`` lists all as kind:start:end, joined by commas, in characters, by start and then kind;
    base_sha256 is the digest of the same list without the random ones. NULL and empty texts have no
    finds; an empty table gives an empty result. Other columns are ignored."""
    def scan(batches):
        scanner = SecretScanner(ranks, ratio)
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                spans = scanner.spans(text)
                kinds = [k for _, k, _ in spans]
                names = [f"{KINDS[k]}:{a}:{b}" for a, k, b in spans]
                base = ",".join(n for n, k in zip(names, kinds) if k < 3)
                rows.append((*(kinds.count(k) for k in range(3)), hashlib.sha256(base.encode()).hexdigest(), ",".join(names), kinds.count(3)))
            columns = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]
            yield pd.concat([pdf[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=columns)], axis=1)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")


def run_scan_secrets(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Secrets in all documents; ``ranks`` defaults to byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return scan_secrets(read_corpus(spark, tables, "documents"), f.read())
