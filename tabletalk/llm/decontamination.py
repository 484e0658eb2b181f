"""Find documents that contain benchmark items, by greedy string tiling.

A document and an item are compared if they share a seed, a run of MIN_MATCH words.  Tiling
then marks the longest match of unmarked words again and again, so passages that were
reordered or interrupted still count.  The share of an item's words under tiles decides.

The benchmark is a stated query set: it is read in blocks of bounded size, one at a time,
and every document is scanned once per block where it lies, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.llm.common import materialise

MIN_MATCH = 5
MIN_COVERAGE = 0.5
BLOCK_WORDS = 500_000
BASE = np.array([0x9E3779B97F4A7C15], np.uint64)
HITS = "array<struct<item_id:string,matched:long,coverage:double>>"


def tokens(text: str) -> list[str]:
    """Lower-cased words without punctuation."""
    return re.findall(r"\w+", text.lower())


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``length`` values, by doubling the window."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done = np.zeros(n, np.uint64), 0
    power, size, factor = values.astype(np.uint64) + np.uint64(1), 1, BASE
    while True:
        if length & size:
            total = total * factor + power[done:done + n]
            done += size
        if 2 * size > length:
            return total
        power = power[:-size] * factor + power[size:]
        factor, size = factor * factor, 2 * size


def tile(item: np.ndarray, doc: np.ndarray, least: int = MIN_MATCH) -> int:
    """Words of ``item`` covered by greedy tiling with ``doc``; both hold word numbers.

    Zero stands for a word that no item has, and marked words are set to values that match
    nothing.  The search length halves from the item's length; at each length all matches
    are extended, and the longest are marked first.
    """
    item, doc = item.astype(np.int64), doc.astype(np.int64)
    doc[doc == 0] = -1
    covered, length = 0, max(least, len(item))
    while True:
        known = window_hashes(item, length)
        rolling = window_hashes(doc, length)
        hits = np.flatnonzero(np.isin(rolling, known))
        matches = []
        for d in hits.tolist():
            for i in np.flatnonzero(known == rolling[d]).tolist():
                if i and d and item[i - 1] == doc[d - 1]:
                    continue  # part of the match that starts one word earlier
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]:
                    n += 1
                if n >= length:
                    matches.append((-n, i, d))
        again = False
        for n, i, d in sorted(matches):
            n = -n
            if (item[i:i + n] != doc[d:d + n]).any() or item[i] < 0:
                again = True  # partly marked by a longer match: look for what is left of it
                continue
            item[i:i + n], doc[d:d + n] = -2, -3
            covered += n
        if not again:
            if length == least:
                return covered
            length = max(least, length // 2)


class Block:
    """An index of some benchmark items: word numbers and the seeds of every item."""

    def __init__(self, items: list[tuple[str, str]]):
        self.names = [name for name, _ in items]
        split = [tokens(text) for _, text in items]
        self.number = {w: k for k, w in enumerate(sorted({w for words in split for w in words}), 1)}
        self.items = [np.array([self.number[w] for w in words], np.int64) for words in split]
        # Items shorter than a seed match as a whole.
        seeds: dict[int, list[tuple[int, int]]] = {}
        for k, item in enumerate(self.items):
            length = min(MIN_MATCH, len(item))
            for h in window_hashes(item, length).tolist() if length else ():
                seeds.setdefault(length, []).append((h, k))
        self.seeds = {}
        for length, pairs in seeds.items():
            pairs.sort()
            self.seeds[length] = (np.array([h for h, _ in pairs], np.uint64), np.array([k for _, k in pairs]))

    def find(self, text: str, coverage: float) -> list[dict]:
        words = tokens(text)
        doc = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        items: set[int] = set()
        strangers = np.concatenate([[0], np.cumsum(doc == 0)])
        for length, (hashes, owners) in self.seeds.items():
            familiar = strangers[length:] == strangers[:-length]  # windows of benchmark words only
            found = np.unique(window_hashes(doc, length)[familiar])
            left, right = np.searchsorted(hashes, found), np.searchsorted(hashes, found, side="right")
            for a, b in zip(left[right > left].tolist(), right[right > left].tolist()):
                items.update(owners[a:b].tolist())
        hits = []
        for k in sorted(items):
            item = self.items[k]
            covered = tile(item, doc, min(MIN_MATCH, len(item)))
            if covered >= coverage * len(item):
                hits.append({"item_id": self.names[k], "matched": covered, "coverage": covered / len(item)})
        return hits


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Block]:
    items, size = [], 0
    rows = benchmark.select(benchmark[item_id].cast("string").alias("id"), benchmark[text].alias("text"))
    for row in rows.filter("text IS NOT NULL").toLocalIterator():
        items.append((row.id, row.text))
        size += len(row.text) // 5 + 1
        if size >= BLOCK_WORDS:
            yield Block(items)
            items, size = [], 0
    if items:
        yield Block(items)


def _search(block: Block, coverage: float):
    @F.pandas_udf(HITS)
    def searched(texts: pd.Series) -> pd.Series:
        return pd.Series([block.find(t, coverage) for t in texts])

    return searched


def _passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[tuple[Block, bool]]:
    """The blocks one after the other, each with whether it is the last."""
    blocks = _blocks(benchmark, item_id, text)
    block = next(blocks, None)
    while block is not None:
        following = next(blocks, None)
        yield block, following is None
        block = following


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``matched`` words and ``coverage`` for each benchmark item in a document.

    Null and empty texts, and items without words, match nothing; repeated documents and items
    are each listed; an empty table on either side gives no rows.  What one block finds is
    stored before the next is read, so memory does not grow with the benchmark.
    """
    found = []
    for block, last in _passes(benchmark, item_id, item_text):
        hits = docs.select(docs[doc_id].alias("doc_id"), F.explode(
            _search(block, coverage)(F.coalesce(docs[text], F.lit("")))).alias("hit")).select("doc_id", "hit.*")
        found.append(hits if last else materialise(spark, hits, "leaks"))
    nothing = docs.select(docs[doc_id].alias("doc_id"), F.explode(F.array().cast(HITS)).alias("hit")).select("doc_id", "hit.*")
    return reduce(DataFrame.union, found) if found else nothing


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; columns unchanged.

    Null and empty texts stay; repeated rows are treated alike; an empty benchmark drops
    nothing.  The rows that one block leaves are stored before the next is read.
    """
    for block, last in _passes(benchmark, "item_id", "text"):
        docs = docs.filter(F.size(_search(block, MIN_COVERAGE)(F.coalesce(docs[text], F.lit("")))) == 0)
        docs = docs if last else materialise(spark, docs, "without-leaks")
    return docs
