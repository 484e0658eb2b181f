"""Compact codes for vectors: each of several equal parts becomes the index of a learned entry.

Every part position has its own codebook, improved in rounds: each part goes to its nearest
entry, then each entry moves to the mean of its parts.  The search keeps exact distances from
every part to a few fixed pivots, computed once.  A round only measures the entries against
the pivots: by the triangle inequality the difference of two pivot distances is a lower bound
of the distance between part and entry.  Entries are tried in the order of their bounds until
the next bound exceeds the best distance found, so most entries are never compared exactly.

Components are integers (fixed-point), so codes and errors are the same in any partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.llm.common import materialise

SCALE = 4096
LARGEST = 1 << 25  # components are held within this bound, so that squared distances fit 64 bits
PIVOTS = 4


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """Fixed-point components, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``x`` to every point."""
    return np.sqrt(((x[:, None, :] - points[None, :, :]) ** 2).sum(axis=2, dtype=np.float64))


def choose_pivots(points: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` of the points, each the farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(_distances(points, points[chosen]).min(axis=1).argmax()))
    return points[chosen]


def nearest(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Index and exact squared distance of each row's nearest entry, the lower index at a tie,
    and how many exact distances that took."""
    entry_to_pivots = _distances(entries, pivots)
    bound = np.zeros((len(x), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - entry_to_pivots[None, :, p]), out=bound)
    # Pivot distances are stored with 24 bits; the bound gives way by more than their rounding.
    bound -= 1e-6 * (to_pivots.max(axis=1, initial=0)[:, None] + entry_to_pivots.max(initial=0))
    np.square(np.maximum(bound, 0, out=bound), out=bound)
    order = np.argsort(bound, axis=1, kind="stable")
    best = np.full(len(x), np.iinfo(np.int64).max)
    code = np.full(len(x), len(entries))
    open_rows, measured = np.arange(len(x)), 0
    for rank in range(len(entries)):
        entry = order[open_rows, rank]
        near = bound[open_rows, entry] <= best[open_rows]
        open_rows, entry = open_rows[near], entry[near]
        if not len(open_rows):
            break
        measured += len(open_rows)
        apart = x[open_rows] - entries[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        known = best[open_rows]
        better = (distance < known) | ((distance == known) & (entry < code[open_rows]))
        best[open_rows[better]], code[open_rows[better]] = distance[better], entry[better]
    return code, best, measured


class Codebooks(NamedTuple):
    entries: np.ndarray  # part x entry x position within the part
    pivots: np.ndarray  # part x pivot x position within the part

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def to_pivots(self, x: np.ndarray) -> np.ndarray:
        return np.stack([_distances(x[:, p], self.pivots[p]) for p in range(len(self.pivots))], 1).astype(np.float32)

    def assign(self, values: pd.Series, pivot_distances: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per part position: the parts, their entries and squared distances."""
        n, (parts, _, width) = len(values), self.entries.shape
        x = np.frombuffer(b"".join(values), np.int32).reshape(n, parts, width).astype(np.int64)
        far = np.frombuffer(b"".join(pivot_distances), np.float32).reshape(n, parts, self.pivots.shape[1])
        for p in range(parts):
            code, distance, _ = nearest(x[:, p], far[:, p].astype(np.float64), self.entries[p], self.pivots[p])
            yield x[:, p], code, distance


def _prepared(vector: Column, books: Codebooks) -> Column:
    """Integer components and pivot distances of a vector, each as the bytes of an array."""
    parts, _, width = books.entries.shape

    @F.pandas_udf("values binary, far binary")
    def measured(vectors: pd.Series) -> pd.DataFrame:
        if (vectors.map(len) != parts * width).any():
            raise ValueError(f"all vectors must have {parts * width} components like the first one")
        x = to_integers(np.stack(vectors.to_list())).reshape(-1, parts, width)
        return pd.DataFrame({"values": [v.tobytes() for v in x.astype(np.int32)],
                             "far": [d.tobytes() for d in books.to_pivots(x)]})

    return measured(vector)


def _improved(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry moved to the mean of its parts, rounded down; unused entries stay."""
    shape = books.entries.shape

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, counts = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            for p, (x, code, _) in enumerate(books.assign(batch["values"], batch["far"])):
                for entry in np.unique(code):
                    mine = x[code == entry]
                    totals[p, entry] += mine.sum(axis=0)
                    counts[p, entry] += len(mine)
        yield pd.DataFrame({"at": np.arange(totals.size), "total": totals.ravel(), "n": counts.ravel()})

    sums = rows.select("v.values", "v.far").mapInPandas(summed, "at long, total long, n long").groupBy("at").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").toPandas()
    entries = books.entries.copy().ravel()
    entries[sums["at"]] = sums["total"].to_numpy() // sums["n"].to_numpy()
    return books._replace(entries=entries.reshape(shape))


def _coded(rows: DataFrame, books: Codebooks) -> DataFrame:
    @F.pandas_udf("code string, error long")
    def coded(values: pd.Series, far: pd.Series) -> pd.DataFrame:
        codes, errors = [], np.zeros(len(values), np.int64)
        for _, code, distance in books.assign(values, far):
            codes.append(code.astype(np.uint8))
            errors += distance
        return pd.DataFrame({"code": [c.tobytes().hex() for c in np.stack(codes, 1)], "error": errors})

    return rows.select("row", coded("v.values", "v.far").alias("c")).select("row", "c.code", "c.error")


def encode(spark: SparkSession, vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
           keep: tuple[str, ...] = (), parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors and encode each one.

    Returns ``row`` (a struct of the id and the ``keep`` columns), ``code`` (two hexadecimal
    digits for each part) and ``error`` (the squared distance, in fixed-point units), and the
    codebooks, which start from the vectors with the smallest ids.  Vectors that are null,
    empty or hold a null or non-finite component are left out; repeated rows count each time;
    an empty table gives an empty result.  All vectors need the same number of components, a
    multiple of ``parts``; the number of entries is at most 256.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be 1 to 256")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.struct(vec_id, *keep).alias("row"), F.col(vector).alias("vector"))
    first = [r.vector for r in kept.orderBy(F.col(f"row.{vec_id}"), "vector").limit(entries).collect()]
    if not first:
        books = Codebooks(np.zeros((parts, 0, 0), np.int64), np.zeros((parts, 0, 0), np.int64))
        return kept.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), books
    if len({len(v) for v in first}) > 1 or len(first[0]) % parts:
        raise ValueError(f"all vectors must have the same number of components, a multiple of {parts}")
    start = to_integers(np.array(first, np.float64)).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(start, np.stack([choose_pivots(p) for p in start]))
    rows = materialise(spark, kept.select("row", _prepared(F.col("vector"), books).alias("v")), "vector-parts")
    for _ in range(rounds):
        books = _improved(rows, books)
    return _coded(rows, books), books
