"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the
text's word shingles.  Equal fingerprints collapse to one row before the search, so exact
copies cost nothing, and only links between different fingerprints are built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.llm import golay
from tabletalk.llm.common import attach, materialise
from tabletalk.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
BLOCK = 1 << 16


def text_fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text; zero if it has no words."""
    tokens = text.encode().lower().split()  # bytes: lower-cases A-Z, splits at ASCII white space
    if not tokens:
        return 0
    width = min(shingle, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width))))
    n = len(tokens) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer; a null text counts as empty."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return hashed(F.coalesce(text, F.lit("")))


def as_hex(value: Column) -> Column:
    """A 64-bit integer as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for at in range(0, len(prints), 4096):
            part = prints[at:at + 4096]
            rows, found = golay.keys(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(part[rows])], ["key", "fp"])


def connect(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints that connect all those a chain of close pairs connects.

    Every fingerprint reached takes all close ones that are still alone, so there are fewer
    links than fingerprints, however many pairs are close.
    """
    alone, found, reached = prints, [], []
    while len(alone):
        if not reached:
            reached, alone = [alone[0]], alone[1:]
        at = reached.pop()
        near = np.bitwise_count((alone ^ at).view(np.uint64)) <= max_distance
        taken, alone = alone[near], alone[~near]
        found.append((np.full(len(taken), at), taken))
        reached.extend(taken)
    return tuple(np.concatenate(side) if side else prints[:0] for side in zip(*found)) or (prints[:0], prints[:0])


def _group_links(max_distance: int):
    """Links within each key's fingerprints; rows come sorted by key and fingerprint."""
    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        first = starts[sizes == 2]  # most groups are pairs or alone
        close = np.bitwise_count((prints[first] ^ prints[first + 1]).view(np.uint64)) <= max_distance
        pairs = [(prints[first[close]], prints[first[close] + 1])]
        pairs += [connect(prints[a:a + n], max_distance) for a, n in zip(starts[sizes > 2], sizes[sizes > 2])]
        a, b = (np.concatenate(side) for side in zip(*pairs))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_group: list[tuple[np.ndarray, np.ndarray]] = []  # a key may go on in the next batch
        for batch in batches:
            keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])
            if last or open_group and open_group[-1][0][-1] != keys[0]:
                open_group.append((keys[:last], prints[:last]))
                yield linked(*(np.concatenate(side) for side in zip(*open_group)))
                open_group = []
            open_group.append((keys[last:], prints[last:]))
        if open_group:
            yield linked(*(np.concatenate(side) for side in zip(*open_group)))

    return found


def connecting_pairs(prints: DataFrame, max_distance: int = golay.MAX_DISTANCE) -> DataFrame:
    """Pairs (a < b) of distinct fingerprints at most ``max_distance`` (up to 3) bits apart.

    Not all such pairs, but enough to connect whatever they all connect.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {golay.MAX_DISTANCE}")
    keyed = prints.select("fp").mapInArrow(_with_keys, "key long, fp long")
    grouped_keys = keyed.repartition("key").sortWithinPartitions("key", "fp")
    return grouped_keys.mapInArrow(_group_links(max_distance), "a long, b long").distinct()


def _fingerprinted(spark: SparkSession, docs: DataFrame, doc_id: str, text: str, shingle: int,
                   *more: Column) -> DataFrame:
    return materialise(spark, docs.select(
        F.monotonically_increasing_id().alias("row"), docs[doc_id].alias("doc_id"),
        fingerprint(docs[text], shingle).alias("fp"), *more), "fingerprints")


def _chosen_rows(spark: SparkSession, rows: DataFrame, max_distance: int) -> DataFrame:
    """Per distinct fingerprint, the doc_id and row number that stand for its whole group."""
    best = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("best")
    prints = materialise(spark, rows.groupBy("fp").agg(best, F.count(F.lit(1)).alias("rows")), "distinct-fingerprints")
    roots = connected_components(spark, connecting_pairs(prints, max_distance))
    joined = prints.join(roots, prints["fp"] == roots["node"]).select("root", "best")
    chosen = joined.groupBy("root").agg(F.min("best").alias("chosen"))
    linked = roots.join(chosen, "root").select("node", "chosen")
    return prints.join(linked, prints["fp"] == linked["node"], "left").select(
        "fp", F.coalesce("chosen", "best").alias("chosen"), "rows")


def grouped(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
            shingle: int = SHINGLE_WORDS, max_distance: int = golay.MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every input row.

    Rows belong together if a chain of fingerprints, each at most ``max_distance`` bits from
    the next, connects them; ``component_id`` is the smallest doc_id among them (null if all
    are null).  Null, empty and blank texts have fingerprint zero and are linked like any
    other; repeated rows are separate rows of one group; an empty table gives an empty
    result; other columns of ``docs`` are not used.
    """
    rows = _fingerprinted(spark, docs, doc_id, text, shingle)
    chosen = materialise(spark, _chosen_rows(spark, rows, max_distance), "chosen-rows")
    # Copies of one text share a fingerprint, which may be very common.
    return attach(rows.select("doc_id", "fp"), chosen, "fp", "rows").select(
        "doc_id", "fp", F.col("chosen.doc_id").alias("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE_WORDS, max_distance: int = golay.MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest doc_id; columns unchanged."""
    rows = _fingerprinted(spark, docs, doc_id, text, shingle,
                          F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    chosen = _chosen_rows(spark, rows, max_distance).select(F.col("chosen.row").alias("row")).distinct()
    return rows.join(chosen, "row", "left_semi").select("doc.*")
