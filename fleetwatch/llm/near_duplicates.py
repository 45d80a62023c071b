"""Near duplicates: a Jaccard join of word-shingle sets through parity sketches.

The shingles' hash range is cut into blocks, and a set's sketch holds for each block the exclusive or
of the hashes that fall into it; a second sketch has single bits. A shingle that only one of two sets has spoils one block at most, so
the number of blocks that differ is a lower bound of the sets' difference, and similar sets must agree
in some blocks. Sets of like size (a size band) use the same blocks, are joined on equal ones, and
every candidate pair is verified on the whole sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetwatch.llm.components import components
from fleetwatch.llm.corpus import pieces, read_corpus, stored
from fleetwatch.llm.shingles import mix, shingle_sets

#: Sets link when PERCENT * union <= 100 * intersection.
PERCENT = 75
#: Sets below this size have a block for each shingle, so blocks are the shingles themselves.
SMALL = 128
#: Blocks compared of larger sets. At the threshold two sets agree in each with a probability of 0.4 or
#: more, so that they share fewer than SHARED of them once in 10**9 links.
BLOCKS = 64
SHARED = 5
PARITY = 256
#: How often the nodes of a block that are still apart are compared with one more node of it, before
#: they are compared with all.
TURNS = 2
BITS = [f"p{k}" for k in range(PARITY // 64)]


def sketch(hashes: np.ndarray, band: int) -> np.ndarray:
    """Keys of a set's non-empty blocks in a size band: the k-th holds sizes from 2**k on, 0 the small."""
    if band == 0:
        return mix(hashes)
    block = (hashes >> np.uint64(32)) * np.uint64(3 << (band - 2)) >> np.uint64(32)
    some = block < BLOCKS
    order = np.argsort(block[some], kind="stable")
    block = block[some][order]
    if not len(block):
        return block
    first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    parity = np.bitwise_xor.reduceat(hashes[some][order], first)
    return mix(parity + mix(block[first] + np.uint64(band << 32)))


def parity(hashes: np.ndarray) -> np.ndarray:
    """PARITY bits that each shingle flips one of. Two sets differ in at least as many shingles as bits."""
    odd = np.bincount((hashes >> np.uint64(56)).astype(np.int64), minlength=PARITY) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def bands(size: int) -> list[int]:
    """The size band of a set and that of larger sets which it may still be similar to."""
    band = lambda n: 0 if n < SMALL else n.bit_length() - 1
    return sorted({band(size), band(size * 100 // PERCENT)}) if size else []


def _sets(docs: DataFrame, with_keys: bool) -> DataFrame:
    """n_shingles and node (a digest of the set) for every row, with the keys or the set itself."""
    columns = ["n_shingles", "node", "more", *(BITS if with_keys else ())]

    def describe(batches):
        import pandas as pd

        for pdf in batches:
            start = 0
            for texts in pieces(pdf["text"].tolist()):
                hashes, counts = shingle_sets(texts)
                rows, at = [], 0
                for n in counts.tolist():
                    own = hashes[at: at + n]
                    at += n
                    node = mix(mix(own + np.uint64(7)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]
                    more = ([{"band": b, "keys": sketch(own, b).view(np.int64)} for b in bands(n)] if with_keys
                            else own.view(np.int64))
                    rows.append((n, node, more, *(parity(own) if with_keys else ())))
                ids = pdf["doc_id"].iloc[start: start + len(texts)].reset_index(drop=True)
                start += len(texts)
                yield pd.concat([ids, pd.DataFrame(rows, columns=columns)], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    more = "array<struct<band: int, keys: array<long>>>" if with_keys else "array<long>"
    return docs.mapInPandas(describe, ", ".join([
        f"doc_id {kind}, n_shingles long, node long, more {more}", *[f"{b} long" for b in columns[3:]]]))


def _verified(pairs: DataFrame, texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "doc_id")
    docs = texts.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = _sets(docs, False).join(wanted, ["node", "doc_id"], "left_semi").dropDuplicates(["node"])
    sets = stored(sets.select("node", F.col("more").alias("items")), "shingle-sets")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common * 100 >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (the size of its set) and component_id, the smallest doc_id
    that chains of links lead to. The result is groups and not pairs: of the links inside a group only
    as many are looked for as hold it together.

    Equal sets are one node. Blocks that only one node has can't link it, and a node that shares too
    few blocks has no similar set and drops out. Of the others' blocks the most common ones are left
    out, as many as every link can spare. The nodes of a block are then compared with the first of
    them and, while apart from it, with a few more; only those still apart are compared with all. So a large
    group of near copies costs a few comparisons for each copy, and no link between groups is lost.

    NULL and empty texts have no shingles and link with nothing, and neither does a text that only rows
    with a NULL id have: rows to compare are found by their ids. Rows that repeat an id and text are
    equal. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sets = stored(_sets(texts, True), "sketches")
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"),
                                                            *[F.max(b).alias(b) for b in BITS])
    keys = sets.join(nodes.select("node", "doc_id"), ["node", "doc_id"], "left_semi").select(
        "node", "n_shingles", F.explode("more").alias("m")).select(
        "node", F.col("n_shingles").alias("size"), "m.band", F.explode("m.keys").alias("key"))
    common = keys.groupBy("key").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    spare = F.when(F.col("band") == 0, F.ceil(F.col("size") * PERCENT / 100)).otherwise(F.lit(SHARED))
    order = Window.partitionBy("node", "band").orderBy(F.desc("nodes"), "key")
    shared = keys.join(common, "key").withColumn("rank", F.row_number().over(order)).where(F.col("rank") >= spare)
    shared = stored(shared.select("node", "size", "key"), "shared-blocks")
    hubs = shared.groupBy("key").agg(F.min("node").alias("hub"))
    first = shared.join(hubs, "key").where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_verified(first, texts, nodes), "links")

    most = (F.col("p.size") + F.col("q.size")) * (100 - PERCENT) / (100 + PERCENT)
    differ = sum((F.bit_count(F.col(f"p.{b}").bitwiseXOR(F.col(f"q.{b}"))) for b in BITS), F.lit(0))
    may_link = ((F.col("p.key") == F.col("q.key")) & (F.col("p.component") != F.col("q.component"))
                & (F.least("p.size", "q.size") * 100 >= F.greatest("p.size", "q.size") * PERCENT)
                & (differ <= most + 1e-6))
    for turn in range(TURNS + 1):
        groups = components(links)
        placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        whole = F.struct("node", "component", "size")
        mixed = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.min_by(
            whole, F.xxhash64("node", "key", F.lit(turn))).alias("hub")).where("least <> most").drop("least", "most")
        placed = stored(placed.join(mixed, "key").join(nodes.select("node", *BITS), "node"), "apart")
        if turn < TURNS:
            others = mixed.select("key", "hub.*").join(nodes.select("node", *BITS), "node")
            apart = placed
            meet = may_link
        else:
            # two nodes share many blocks: they meet in the first of them only
            own = placed.groupBy("node").agg(F.collect_set("key").alias("keys"))
            others = placed.join(own, "node")
            apart = others.where("component <> hub.component")
            meet = may_link & (F.array_min(F.array_intersect("p.keys", "q.keys")) == F.col("p.key"))
        pairs = apart.alias("p").join(others.alias("q"), meet).select(
            F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b")).distinct()
        known = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        links = stored(known.union(_verified(stored(pairs, "candidates"), texts, nodes)), "links")
    groups = components(links)

    whole = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = whole.join(smallest, "component").select("node", "component_id")
    return sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(
        named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(read_corpus(spark, tables, "documents"))
