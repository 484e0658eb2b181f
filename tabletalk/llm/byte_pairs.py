"""Byte-level BPE encoding and decoding of whole corpora.

A text is split into words by a fixed pattern and each word's bytes are merged pair by pair,
lowest rank first.  Words repeat, so every task merges a word once and remembers its tokens,
in a store of bounded size.  Nothing is shuffled.

Bytes are handled as strings with one character (U+0000 to U+00FF) per byte.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletalk.llm.token_counts import merge_pairs

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MAX_REMEMBERED = 400_000
BATCH_TOKENS = 1_000_000


def read_ranks(path: str) -> dict[str, int]:
    """Ranks by token from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}


class Encoder(dict):
    """Maps a word to its token ids, packed as 32-bit integers."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(PATTERN).findall
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token.encode("latin-1")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        symbols = word.encode().decode("latin-1")
        parts = [symbols] if symbols in self.ranks else merge_pairs(symbols, self.ranks.get)[0]
        packed = self[word] = np.array([self.ranks[p] for p in parts if p is not None], np.int32).tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, token ``ids`` and the bytes ``decoded`` from them, for every row of ``docs``.

    Null texts count as empty and have no tokens; a null key stays null; repeated rows are
    encoded alike; an empty table gives an empty result; other columns are not used.
    """
    ranks = read_ranks(rank_file)

    def batch_of(keys: list, ids: list[np.ndarray], texts: list[bytes]) -> pa.RecordBatch:
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, np.concatenate([*ids, np.zeros(0, np.int32)])),
             pa.array(texts, pa.binary())], ["key", "ids", "decoded"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks)
        for batch in batches:
            keys, ids, texts, size = [], [], [], 0
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encoder.encode(text.as_py())
                keys.append(name)
                ids.append(found)
                texts.append(encoder.decode(found))
                size += len(found)
                if size >= BATCH_TOKENS:
                    yield batch_of(keys, ids, texts)
                    keys, ids, texts, size = [], [], [], 0
            yield batch_of(keys, ids, texts)

    return docs.select(docs[key].cast("long").alias("key"), F.coalesce(docs[text], F.lit("")).alias("text")).mapInArrow(
        encoded, "key long, ids array<int>, decoded binary").withColumnRenamed("key", key)
