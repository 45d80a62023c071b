"""The prefix trie of conversations: which openings they share, and what reading each once would save.

Conversations are sorted by their turns, so that those with a common opening stand side by side. The
length of the opening that two neighbours share is a link between them. Each block of the sorted table
joins its neighbours with union-find, deepest links first: a join of components is a node where
conversations part. Openings that reach over the edge of a block give a few partial nodes in each, which
are added up at the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import stored

#: Bytes that stand for a turn in a conversation's sort key.
TURN = 16
#: Conversations in a block, about.
BLOCK = 50_000
#: Conversation ids in one piece of a list that several blocks hold.
IDS = 500
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
FOUND = ", ".join(f"{c} long" for c in NODE) + ", ends string, link binary, parent_link binary"


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two keys share at their beginning; -1 if one is missing."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[(low * TURN): middle * TURN] == b[(low * TURN): middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def _links(key: bytes, depth: int) -> list[bytes]:
    """Names of the openings of 0 to ``depth`` turns, the same in every block."""
    names, so_far = [], hashlib.sha256()
    for k in range(depth + 1):
        names.append(so_far.digest()[:TURN])
        so_far.update(key[k * TURN: (k + 1) * TURN])
    return names


def block_nodes(rows: pd.DataFrame, before: bytes | None, after: bytes | None) -> list[tuple]:
    """The trie nodes of one sorted block of conversations between the keys ``before`` and ``after``.

    A node that other blocks share has a link. Its numbers are this block's part, and the ids of the
    conversations that end there follow in rows without a depth."""
    keys, ids = rows["key"].tolist(), rows["conv_id"].to_numpy(np.int64)
    first = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
    copies = np.diff([*first, len(keys)])
    keys = [keys[i] for i in first]
    count = len(keys)
    sizes = [np.concatenate([[0], np.asarray(rows["sizes"].iloc[i], np.int64)]).cumsum() for i in first]
    deep = [len(k) // TURN for k in keys]
    common = [shared_turns(a, b) for a, b in zip([before, *keys], [*keys, after])]
    known = [s[max(c, 0)] for s, c in zip(sizes, common)]  # bytes of the opening that stood before

    def sums(values) -> list[int]:
        return [0, *np.cumsum(np.asarray(values, np.int64)).tolist()]

    convs, bytes_ = sums(copies), sums([n * s[-1] for n, s in zip(copies, sizes)])
    new = sums([s[-1] - k for s, k in zip(sizes, known)])
    leaves = sums([common[i + 1] < deep[i] for i in range(count)])
    here = _links(keys[0], common[0]), _links(keys[-1], common[-1])

    # a component is an interval of keys, held by its first: its last key, depth, children and smallest id,
    # and the rows of its children, which wait for their parent's id
    up, last, top = list(range(count)), list(range(count)), deep[:]
    kids, least, waiting = [0] * count, ids[first].tolist(), [[] for _ in keys]
    out: list[list] = []

    def find(i: int) -> int:
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return i

    def close(a: int, depth: int) -> None:
        """Writes the nodes of component ``a`` that lie deeper than ``depth``."""
        z = last[a] + 1
        for d in range(top[a], depth, -1):
            link = here[0][d] if a == 0 and d <= common[0] else here[1][d] if z == count and d <= common[-1] else None
            before_it = sizes[a][max(d - 1, 0)]
            n = convs[z] - convs[a]
            saved = bytes_[z] - bytes_[a] - n * before_it - (new[z] - new[a] - max(0, before_it - known[a]))
            row = [least[a], d, None, n, kids[a] - (a == 0 and d < common[0]), leaves[z] - leaves[a], int(saved), None, link, None]
            for child in waiting[a]:
                child[2], child[9] = (least[a], None) if link is None else (None, link)
            if deep[a] == d:
                members = ids[first[a]: first[a] + copies[a]]
                if link is None:
                    row[7] = hashlib.sha256(",".join(map(str, members)).encode()).hexdigest()
                for k in range(0, len(members) if link else 0, IDS):
                    some = members[k: k + IDS]
                    out.append([int(some[0]), *[None] * 6, ",".join(map(str, some)), link, None])
            out.append(row)
            waiting[a], kids[a] = [row], 1
        top[a] = min(top[a], depth)

    for i in sorted(range(1, count), key=lambda i: -common[i]):
        a, b = find(i - 1), find(i)
        close(a, common[i])
        close(b, common[i])
        up[b], last[a], least[a], kids[a] = a, last[b], min(least[a], least[b]), kids[a] + kids[b]
        small, large = sorted((waiting[a], waiting[b]), key=len)
        large.extend(small)
        waiting[a], waiting[b] = large, []
    close(0, -1)
    return out


def _hash_lists(batches):
    """SHA-256 of each link's pieces, which come in order, joined by commas."""
    link, so_far = None, None
    for pdf in batches:
        done = []
        for name, piece in zip(pdf["link"], pdf["ends"]):
            if name != link:
                if link is not None:
                    done.append((link, so_far.hexdigest()))
                link, so_far = name, hashlib.sha256()
            else:
                so_far.update(b",")
            so_far.update(piece.encode())
        yield pd.DataFrame(done, columns=["link", "ends"])
    if link is not None:
        yield pd.DataFrame([(link, so_far.hexdigest())], columns=["link", "ends"])


def conversation_keys(turns: DataFrame) -> DataFrame:
    """Per conversation its sort key, one digest of role and text for each turn, and each text's bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256), 1, 2 * TURN)
    each = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    whole = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("key"), F.col("t.size").alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d is a distinct sequence of first d turns, the root the empty one. Columns: conv_id,
    the smallest conversation that starts so; depth; parent_conv_id, the same for the node above (root:
    NULL); n_convs, conversations that start so; n_children; n_leaves, nodes without children at or below
    it; saved_tokens, the UTF-8 bytes that need not be read again at or below it if each node's last text
    is read once; ends_sha256, the digest of the comma-joined ids of conversations that end there.

    ``conversations`` (conv_id) names those that count, also without turns; by default all that have
    turns. NULL roles and texts are empty. A NULL turn comes first; turns with the same number are in the
    order of their digests, and repeated turns count each time. Turns without conv_id belong to no
    conversation. Without conversations there are no nodes. Other columns are ignored. A conversation's
    digests (24 bytes a turn) must fit in a task; its texts and its copies need not.
    """
    spark = turns.sparkSession
    keys = conversation_keys(turns)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        keys = ids.join(keys, "conv_id", "left")
    keys = stored(keys.select("conv_id", F.coalesce("key", F.lit(b"")).alias("key"),
                              F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes")), "conversations")
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), keys.count() // BLOCK + 1)
    # equal conversations are dealt by their ids, so that a common one fills several blocks
    blocks = stored(keys.repartitionByRange(count, "key", "conv_id").withColumn("block", F.spark_partition_id()), "blocks")
    order = Window.orderBy("block")  # one row per block
    edges = blocks.groupBy("block").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "block", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))

    def nodes(rows: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
        found = block_nodes(rows.sort_values(["key", "conv_id"]), edge["before"].iloc[0], edge["after"].iloc[0])
        out = pd.DataFrame(found, columns=[*NODE, "ends", "link", "parent_link"], dtype=object)
        return out.astype({c: "Int64" for c in NODE})

    found = stored(blocks.groupBy("block").cogroup(edges.groupBy("block")).applyInPandas(nodes, FOUND), "nodes")
    pieces = found.where("depth is null").select("link", "conv_id", "ends")
    lists = pieces.repartition("link").sortWithinPartitions("link", "conv_id").mapInPandas(_hash_lists, "link binary, ends string")
    shared = found.where("link is not null and depth is not null").groupBy("link").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_link").alias("parent_link"),
        *[F.sum(c).alias(c) for c in NODE[3:]])
    shared = stored(shared.join(lists, "link", "left"), "shared")
    whole = found.where("link is null").unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")))
    parents = shared.select(F.col("link").alias("parent_link"), F.col("conv_id").alias("parent"))
    return whole.join(parents, "parent_link", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), *NODE[3:],
        F.coalesce("ends", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
