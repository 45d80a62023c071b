"""SimHash fingerprints of texts, and the search for fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
SHINGLE = 5
BLOCKS = 5
WHITE = "[\\x20\\x09-\\x0D]+"
#: A long holds four vote counters of 16 bits, or two of 32 bits. With at most MOST votes a shingle,
#: CHUNK shingles can't overflow the former.
LANES = sum(1 << 16 * k for k in range(4))
WIDE = sum(0xFFFF << 32 * k for k in range(2))
MOST = 15
CHUNK = 2048


def _terms(docs: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """``keys``, the shingle's place _at and _t, a struct of SHINGLE successive words, for every shingle (fewer words in a
    short text; NULLs for a text without words). The words are a column of their own first, as a
    text would otherwise be split again for each of a shingle's words."""
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    words = docs.select(*keys, F.array_remove(F.split(text, WHITE), "").alias("_words"))
    n = F.greatest(F.size("_words") - (SHINGLE - 1), F.lit(1))
    return words.select(*keys, F.posexplode_outer(F.arrays_zip(*[
        F.slice("_words", k + 1, n).alias(f"w{k}") for k in range(SHINGLE)])).alias("_at", "_t"))


def fingerprints(docs: DataFrame, keys: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """A fingerprint of BITS bits for each distinct value of ``keys``.

    Every shingle's hash votes on each bit with as many votes as its first word has bytes, MOST at
    most, so that boilerplate made of short words counts for less; a bit is set if it got over half
    of all votes. Four counters share one long column, so 64 bits cost 16 sums over CHUNK shingles;
    the counters of a text's chunks are then added up in wider ones. The task that splits a text
    also sums its votes, and one row a chunk is shuffled.

    Returns ``keys`` and the columns f0, f1 (long). NULL, empty and blank texts get the fingerprint
    0; rows with the same keys count as one text; other columns are ignored.
    """
    words = [F.col(f"_t.w{k}") for k in range(SHINGLE)]
    hashes = _terms(docs, keys, text_col).select(
        *keys, F.floor(F.coalesce("_at", F.lit(0)) / CHUNK).alias("_chunk"),
        F.least(F.coalesce(F.octet_length("_t.w0"), F.lit(0)), F.lit(MOST)).cast("long").alias("_w"),
        *[F.xxhash64(F.lit(s), *words).alias(f"_h{s}") for s in range(BITS // 64)])
    chunks = hashes.groupBy(*keys, "_chunk").agg(F.sum("_w").alias("_total"), *[
        F.sum(F.shiftright(f"_h{s}", i).bitwiseAND(F.lit(LANES)) * F.col("_w")).alias(f"_v{s}_{i}")
        for s in range(BITS // 64) for i in range(16)])
    votes = chunks.groupBy(*keys).agg(F.sum("_total").alias("_total"), *[
        F.sum(F.shiftright(f"_v{s}_{i}", 16 * odd).bitwiseAND(F.lit(WIDE))).alias(f"_v{s}_{i + 16 * odd}")
        for s in range(BITS // 64) for i in range(16) for odd in range(2)])

    def word(s: int) -> Column:
        bits = []
        for i in range(32):
            low, high = F.col(f"_v{s}_{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright(f"_v{s}_{i}", 32)
            for count, at in ((low, i), (high, i + 32)):
                one = F.lit((1 << at) - (1 << 64 if at == 63 else 0))
                bits.append(F.when(count * 2 > F.col("_total"), one).otherwise(F.lit(0)).cast("long"))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return votes.select(*keys, *[word(s).alias(f"f{s}") for s in range(BITS // 64)])


def hex_fingerprint(f0: Column | str, f1: Column | str) -> Column:
    """A fingerprint as 32 lower-case hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(f), 16, "0") for f in (f0, f1)]))


def distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """In how many bits two fingerprints differ."""
    return reduce(lambda x, y: x + y, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b)])


def _block_keys(radius: int) -> Column:
    """One key for each choice of BLOCKS - radius blocks: the table's number and the bits chosen.
    Two fingerprints within ``radius`` bits agree in all bits of one table at least."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    edges = [BITS * k // BLOCKS for k in range(BLOCKS + 1)]
    keys = []
    for table, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - radius)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        parts = [(mask >> 64 * s) & (2 ** 64 - 1) for s in range(2)]
        signed = [p - 2 ** 64 if p >= 2 ** 63 else p for p in parts]
        keys.append(F.struct(F.lit(table).alias("t"), *[
            F.col(f"f{s}").bitwiseAND(F.lit(signed[s]).cast("long")).alias(f"k{s}") for s in range(2)]))
    return F.array(*keys)


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints (f0, f1 of ``queries``; g0, g1 of ``index``) that differ in at
    most ``radius`` bits, found through permuted block tables; none is missed. The columns other
    than f0 and f1 are ignored; equal fingerprints are searched once."""
    q = queries.select("f0", "f1").distinct().select("f0", "f1", F.explode(_block_keys(radius)).alias("k"))
    x = index.select("f0", "f1").distinct().select(
        F.col("f0").alias("g0"), F.col("f1").alias("g1"), F.explode(_block_keys(radius)).alias("k"))
    close = distance([q.f0, q.f1], [x.g0, x.g1]) <= radius
    return q.join(x, (q.k == x.k) & close).select("f0", "f1", "g0", "g1").distinct()


def near_counts(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """Per fingerprint (f0, f1) of ``queries``: how many rows of ``prints`` lie within ``radius`` bits
    (its own row and equal ones included)."""
    sizes = prints.groupBy(F.col("f0").alias("g0"), F.col("f1").alias("g1")).agg(F.count(F.lit(1)).alias("n"))
    return within_radius(queries, prints, radius).join(sizes, ["g0", "g1"]).groupBy("f0", "f1").agg(
        F.sum("n").alias("n_near"))
