"""Toxic text by compression distance: which of two zstandard dictionaries shortens it more.

One dictionary holds language typical of toxic documents, the other that of ordinary ones.
Each window of a text (a word, or 32 characters of a longer one) is compressed with both;
a text's distance is the largest number of bytes that the toxic dictionary saves over the
ordinary one in any window.  A logistic curve fitted to labelled texts turns distances into
calibrated scores.

Dictionary content is chosen by the number of different words a term follows, not by plain
frequency, so that a passage copied into many toxic documents does not look typical.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.llm.common import labelled_sample, let, words

WINDOW_CHARS = 32
TOXIC_BYTES, ORDINARY_BYTES = 8 << 10, 32 << 10
MAX_REMEMBERED = 400_000
# Both dictionaries end with this passage.  Each window is set between two copies of it,
# because zstandard stores inputs of a few bytes as they are.
FRAME = bytes(range(33, 97))


class Model(NamedTuple):
    toxic: bytes
    ordinary: bytes
    slope: float
    offset: float


class DistanceScorer(dict):
    """Bytes saved per window, remembered for windows seen before."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self.compressors = [self._compressor(d) for d in (ordinary, toxic)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, min_match=4, strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=0, write_checksum=0, write_dict_id=0)
        dictionary = zstandard.ZstdCompressionDict(content + FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def __missing__(self, window: str) -> int:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        framed = FRAME + f" {window} ".encode() + FRAME
        ordinary, toxic = (len(c.compress(framed)) for c in self.compressors)
        saved = self[window] = ordinary - toxic
        return saved

    def distance(self, text: str) -> int:
        """The most bytes saved in any window; zero for a text without words."""
        windows: set[str] = set()
        for word in set(text.lower().split()):
            if len(word) <= WINDOW_CHARS:
                windows.add(word)
            else:
                windows.update(re.findall(f".{{1,{WINDOW_CHARS}}}", word))
        return max((self[w] for w in windows), default=0)


def distance(text: Column, toxic: bytes, ordinary: bytes) -> Column:
    @F.pandas_udf("long")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = DistanceScorer(toxic, ordinary)
        for texts in batches:
            yield pd.Series([scorer.distance(t) for t in texts], dtype="int64")

    return measured(F.coalesce(text, F.lit("")))


def _dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """Terms typical of toxic and of ordinary rows (``text``, ``toxic``), the most typical last."""
    follows = let(words(F.lower("text")), lambda w: F.transform(
        w, lambda x, i: F.struct(x.alias("term"), F.get(w, i - 1).alias("after"))))
    contexts = sample.select("toxic", F.explode(follows).alias("p")).select("toxic", "p.*").distinct()
    terms = contexts.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    terms = terms.persist()
    total = terms.agg(F.sum("t"), F.sum("o")).first()
    if not total[0] or not total[1]:
        terms.unpersist()
        return b"", b""
    share = total[0] / (total[0] + total[1])
    # Standard deviations above the number of toxic contexts expected by chance.
    excess = (F.col("t") - (F.col("t") + F.col("o")) * share) / F.sqrt((F.col("t") + F.col("o")) * share * (1 - share))
    scored = terms.select("term", "t", "o", excess.alias("excess"))
    toxic = scored.filter("t >= 5 AND t > 9 * o AND excess > 6").orderBy(F.desc("excess"), "term")
    ordinary = scored.filter("o >= 2 AND excess <= 2").orderBy(F.desc("o"), "term")
    built = tuple(" ".join(r.term for r in reversed(rows.limit(size // 4).collect())).encode()[-size:]
                  for rows, size in ((toxic, TOXIC_BYTES), (ordinary, ORDINARY_BYTES)))
    terms.unpersist()
    return built


def _fit_curve(table: pd.DataFrame) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (distance, toxic, n) counts, lightly damped."""
    x, y, n = (table[c].to_numpy(float) for c in ("distance", "toxic", "n"))
    design = np.stack([x, np.ones_like(x)], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (n * (y - p)) - 0.1 * weights
        curvature = design.T @ (design * (n * p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        weights += np.linalg.solve(curvature, gradient)
    return float(weights[0]), float(weights[1])


def train(spark: SparkSession, texts: DataFrame, labels: DataFrame, per_label: int = 4000) -> Model | None:
    """Fit on ``texts`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most about ``per_label`` rows of each label are used.  None if either class is missing.
    """
    counts, sample = labelled_sample(spark, texts, labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")),
                                     "toxic", per_label)
    if not counts.get(0) or not counts.get(1):
        return None
    toxic, ordinary = _dictionaries(sample)
    table = sample.select(distance(F.col("text"), toxic, ordinary).alias("distance"), "toxic").groupBy(
        "distance", "toxic").agg(F.count("*").alias("n")).toPandas()
    for value, total in counts.items():  # back to the classes' true shares
        of = table["toxic"] == value
        table["n"] = table["n"].where(~of, table["n"] * total / max(1, table.loc[of, "n"].sum()))
    return Model(toxic, ordinary, *_fit_curve(table))


def scores(text: Column, model: Model | None) -> Column:
    """Probability that a text is toxic.

    Null and empty texts get the score of a text without a toxic window; equal texts score
    alike; without a model every score is zero.
    """
    if model is None:
        return F.lit(0.0)
    return 1 / (1 + F.exp(-(model.slope * distance(text, model.toxic, model.ordinary) + model.offset)))
