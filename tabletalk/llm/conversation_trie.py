"""The prefix trie of conversations: which openings are shared, by whom, and what sharing saves.

A node is a distinct sequence of first turns; its members are the conversations that start
with it.  Each shard holds a block of conversations with consecutive ids.  Its index maps
(position, turn) to a bitset of conversations, and a depth-first walk intersects a node's
bitset with the postings of the next position: every intersection is a child.  Shards never
need each other: their nodes are merged by a digest of the prefix, so a conversation copied
very often is one node per shard and not one row per copy.

Sums over subtrees are not gathered along the tree.  Every node is owned by its smallest
member, whose own nodes are the lower end of its path.  Each conversation therefore adds the
total of its own nodes to the nodes above them, which takes at most one row per turn.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabletalk.llm.common import attach, materialise, words

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 100_000
ROOT = hashlib.blake2b(digest_size=16).digest()


class Conversation(NamedTuple):
    conv_id: int
    turns: list[bytes]  # digest of role and text
    words: list[int]
    prefixes: list[bytes]  # digest of the first 0, 1, 2, ... turns


class Node(NamedTuple):
    node: bytes
    parent: bytes | None
    depth: int
    words: int
    conv_id: int
    n_convs: int
    n_ends: int
    ends: str


def walk(shard: list[Conversation]) -> Iterator[Node]:
    """All nodes of one shard of conversations in ascending order of id."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(shard):
        ended[len(conversation.turns)] |= 1 << i
        for place in enumerate(conversation.turns):
            postings[place] |= 1 << i
    stack = [(0, (1 << len(shard)) - 1)] if shard else []
    while stack:
        depth, members = stack.pop()
        lowest = shard[_first(members)]
        ends = members & ended.get(depth, 0)
        yield Node(lowest.prefixes[depth], lowest.prefixes[depth - 1] if depth else None, depth,
                   lowest.words[depth - 1] if depth else 0, lowest.conv_id, members.bit_count(), ends.bit_count(),
                   ",".join(str(shard[i].conv_id) for i in _bits(ends)))
        going_on = members ^ ends
        while going_on:
            child = members & postings[depth, shard[_first(going_on)].turns[depth]]
            stack.append((depth + 1, child))
            going_on &= ~child


def _first(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _first(bitset)
        bitset &= bitset - 1


NODE_SCHEMA = ("node binary, parent binary, depth long, words long, conv_id long, n_convs long, n_ends long, "
               "ends string")


def _walk_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shard: list[Conversation] = []
    turns = 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            conversation = Conversation(*(list(v) if i else v for i, v in enumerate(row)))
            if len(shard) == SHARD_CONVERSATIONS or turns > SHARD_TURNS:
                yield pd.DataFrame(walk(shard), columns=Node._fields)
                shard, turns = [], 0
            shard.append(conversation)
            turns += len(conversation.turns)
    yield pd.DataFrame(walk(shard), columns=Node._fields)


def prefixes(turns: Column) -> Column:
    """Digests of the first 0, 1, 2, ... of an array of turn digests."""
    @F.pandas_udf("array<binary>")
    def chained(rows: pd.Series) -> pd.Series:
        found = []
        for row in rows:
            path = [ROOT]
            for turn in row:
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
            found.append(path)
        return pd.Series(found)

    return chained(turns)


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``: an array of (digest of role and text, words) in order of turn.

    A null turn comes first, and a null role or text counts as empty.  Turns with equal numbers
    are ordered by their digests.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", F.octet_length(role), role, text).cast("binary"), 256), 1, 32))
    slim = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.size(words(text)).alias("words")).alias("t"))
    ordered = F.sort_array(F.collect_list("t"))
    return slim.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["digest"], t["words"])).alias("turns"))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined pieces; rows come sorted by node and piece."""
    node, state = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for next_node, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if next_node != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = next_node, hashlib.sha256(ends.encode())
            else:
                state.update(b"," + ends.encode())
        yield _digest_batch(done)
    if node is not None:
        yield _digest_batch([(node, state.hexdigest())])


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                       pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def trie(spark: SparkSession, convs: DataFrame) -> DataFrame:
    """One row per node of the trie of ``convs`` (``conv_id``, ``turns`` as in ``conversations``).

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree, itself included),
    ``saved_tokens`` (words that the subtree's shared turns would repeat) and ``ends_sha256``
    (digest of the ids that end here, ascending and comma-joined).  Conversations without
    turns are members of the root only.  An empty table has no nodes.  Ids are unique and not null.
    """
    paths = materialise(spark, convs.select(
        "conv_id", F.transform("turns", lambda t: t["digest"]).alias("turns"),
        F.transform("turns", lambda t: t["words"]).alias("words")).withColumn("prefixes", prefixes(F.col("turns"))),
        "conversation-paths")
    # Ranges of ids keep the end lists of different shards in ascending order.
    shards = materialise(spark, paths.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInPandas(
        _walk_shards, NODE_SCHEMA), "trie-shards")
    nodes = materialise(spark, shards.groupBy("node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends")), "trie-nodes")

    saved = (F.col("n_convs") - 1) * F.col("words")
    leaf = (F.col("n_convs") == F.col("n_ends")).cast("long")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = nodes.select("node", "parent", "depth", "conv_id", "n_convs", F.sum(saved).over(upwards).alias("own_saved"),
                       F.sum(leaf).over(upwards).alias("own_leaves"))
    tops = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum(saved).alias("saved"), F.sum(leaf).alias("leaves"))
    above = tops.filter("top > 0").join(paths.select("conv_id", "prefixes"), "conv_id").select(
        F.explode(F.slice("prefixes", 1, F.col("top").cast("int"))).alias("node"), "saved", "leaves", F.lit(0).alias("child"))
    children = nodes.filter("depth > 0").select(F.col("parent").alias("node"), F.lit(0).alias("saved"),
                                                F.lit(0).alias("leaves"), F.lit(1).alias("child"))
    below = above.union(children).groupBy("node").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"), F.sum("child").alias("n_children"))
    ends = shards.filter("n_ends > 0").select("node", "ends", "conv_id").repartition("node").sortWithinPartitions(
        "node", "conv_id").select("node", "ends").mapInArrow(_list_digests, "node binary, ends_sha256 string")
    none = lambda c: F.coalesce(c, F.lit(0))
    full = materialise(spark, own.join(below, "node", "left").join(ends, "node", "left").select(
        "node", "parent", "conv_id", "depth", "n_convs", none("n_children").alias("n_children"),
        (F.col("own_leaves") + none("leaves")).alias("n_leaves"), (F.col("own_saved") + none("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")), "trie-totals")
    parents = full.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
                                                   F.col("n_children").alias("served"))
    return attach(full, parents, "parent", "served").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
