"""Token counts of a sentencepiece BPE vocabulary, by merging with a heap and a linked list.

A text's count is its number of initial symbols minus the merges made, so no token ids are
built.  Each merge costs the logarithm of the word's length; words repeat, so every worker
keeps the counts of words it has seen, in a store of bounded size.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MAX_REMEMBERED = 400_000


def merge_pairs(symbols: str, rank: Callable[[str], float | None]) -> tuple[list[str | None], int]:
    """Merge adjacent parts, the pair of lowest rank (then the leftmost) first, until none is left.

    Returns the parts, with None where a part was merged into the one before, and the number
    of merges.
    """
    parts: list[str | None] = list(symbols)
    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, 2) for i in range(n - 1) if (r := rank(symbols[i:i + 2])) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, left, length = heapq.heappop(heap)
        right = after[left]
        # An entry is out of date once either side has been merged into something else.
        if parts[left] is None or right >= n or len(parts[left]) + len(parts[right]) != length:
            continue
        merged = parts[left] + parts[right]
        parts[left], parts[right] = merged, None
        merges += 1
        follower = after[left] = after[right]
        if follower < n:
            before[follower] = left
            if (r := rank(merged + parts[follower])) is not None:
                heapq.heappush(heap, (r, left, length + len(parts[follower])))
        leader = before[left]
        if leader >= 0 and (r := rank(parts[leader] + merged)) is not None:
            heapq.heappush(heap, (r, leader, len(parts[leader]) + length))
    return parts, merges


class PieceCounter(dict):
    """Maps a segment to its token count, counting it when it is first asked for.

    ``pieces`` maps each vocabulary piece to its merge rank: the lower, the earlier merged.
    A character without a piece falls back to one token per UTF-8 byte.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces
        # Without a piece that has a space after another character, words merge independently.
        self.separable = not any(SPACE in p.lstrip(SPACE) for p in pieces)

    def __missing__(self, segment: str) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        count = self[segment] = self.merge_count(segment)
        return count

    def merge_count(self, segment: str) -> int:
        parts, merges = merge_pairs(segment, self.pieces.get)
        fallback = sum(len(p.encode()) - 1 for p in parts if p is not None and len(p) == 1 and p not in self.pieces)
        return len(segment) - merges + fallback

    def count(self, text: str) -> int:
        """Tokens of a whole text, with the leading space that the vocabulary expects."""
        if not text:
            return 0
        if not self.separable:
            return self.merge_count(SPACE + text.replace(" ", SPACE))
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            marked = SPACE + text.replace(" ", SPACE)
            return sum(map(self.__getitem__, re.findall(f"{SPACE}+[^{SPACE}]*", marked)))
        return sum(self[SPACE + word] for word in text.split(" "))


def read_pieces(model_file: str) -> dict[str, float]:
    """The mergeable pieces of a sentencepiece BPE model with their ranks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


def token_count(text: Column, pieces: dict[str, float]) -> Column:
    """Tokens of ``text`` without begin, end or other special tokens; null counts as empty.

    The vocabulary travels to the workers with the function; its size is fixed.
    """
    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(pieces)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counted(F.coalesce(text, F.lit("")))


def with_token_counts(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """``docs`` as column ``doc``, with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Null and empty texts have no tokens; repeated rows are counted alike; an empty table
    gives an empty result; input columns stay inside ``doc`` and cannot clash.
    """
    counted = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                          F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(docs[text], read_pieces(model_file)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
