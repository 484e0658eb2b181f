"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters.  The weights are
trained with follow-the-regularised-leader steps, whose elastic-net penalty sets most of
them to zero: groups of rows are trained side by side and their weights averaged.  A
temperature fitted to rows left out of training calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletalk.llm.common import bounded_sample, label_counts

BUCKETS = 1 << 15
MAX_N = 3
GROUPS = 6
UNKNOWN = "und"


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text and how often each occurs; all but letters read as spaces."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    chars = np.where((chars > 127) | ((chars >= 97) & (chars <= 122)), chars, 32).astype(np.uint64)
    total = np.zeros(BUCKETS, np.int64)
    gram = chars
    for n in range(1, MAX_N + 1):
        if n > 1:
            gram = gram[:-1] * np.uint64(1_000_003) + chars[n - 1:]
        mixed = (gram + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)  # wraps at 64 bits
        total += np.bincount((mixed >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # bucket x language
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        at, values = vector(text, self.idf)
        return values @ self.weights[at]


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's TF-IDF vector of length one, as bucket numbers and values."""
    at, count = ngrams(text)
    values = np.log1p(count) * idf[at]
    return at, values / max(np.linalg.norm(values), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_rows(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, rate: float = 1.0,
               l1: float = 0.02, l2: float = 0.1, passes: int = 3) -> np.ndarray:
    """Weights after follow-the-regularised-leader steps over (buckets, values, language) rows."""
    z, squares = np.zeros((BUCKETS, languages)), np.zeros((BUCKETS, languages))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((1 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for at, values, language in rows:
            w = weights(at)
            error = softmax(values @ w)
            error[language] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    return weights(slice(None))


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed inverse document frequency of every bucket over all rows of ``text``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[ngrams(text)[0]] += 1
                rows += 1
        if rows:  # one entry more for the number of texts
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(np.append(seen, rows))],
                                             ["bucket", "n"])

    totals = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    n = np.zeros(BUCKETS + 1)
    n[totals["bucket"].to_numpy(np.int64)] = totals["n"]
    return np.log((1 + n[-1]) / (1 + n[:-1])) + 1


def fit_temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the smallest mean log loss, from a fine geometric grid."""
    if not len(truth):
        return 1.0
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 241), key=loss))


def train(labelled: DataFrame, per_language: int = 1000) -> Model | None:
    """Fit on ``doc_id``, ``text`` and ``lang``, at most ``per_language`` rows of each language.

    Document frequencies cover all rows.  Rows without text or language are left out; None
    if nothing remains.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = label_counts(labelled, "lang")
    if not counts:
        return None
    languages = sorted(counts)
    number = {name: k for k, name in enumerate(languages)}
    idf = document_frequencies(labelled)
    sample = bounded_sample(labelled, "lang", "doc_id", counts, per_language).select(
        "text", "lang", F.pmod(F.xxhash64("text", "doc_id"), F.lit(GROUPS)).alias("part"))

    def fitted(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["text", "lang"])  # the same order in every run
        rows = [(*vector(t, idf), number[name]) for t, name in zip(group["text"], group["lang"])]
        np.random.default_rng(0).shuffle(rows)
        w = train_rows(rows, len(languages))
        at, language = np.nonzero(w)
        return pd.DataFrame({"bucket": at, "language": language, "weight": w[at, language]})

    # Part zero is left for calibration.
    trained = sample.filter("part > 0").groupBy("part").applyInPandas(fitted, "bucket long, language long, weight double")
    total = trained.groupBy("bucket", "language").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros((BUCKETS, len(languages)))
    weights[total["bucket"].to_numpy(np.int64), total["language"].to_numpy(np.int64)] = total["weight"] / (GROUPS - 1)
    model = Model(languages, idf.astype(np.float32), weights.astype(np.float32))

    @F.pandas_udf("array<double>")
    def logits(texts: pd.Series) -> pd.Series:
        return pd.Series([model.logits(t).astype(float) for t in texts])

    left_out = sample.filter("part = 0").select("lang", logits("text").alias("z")).toPandas()
    truth = left_out["lang"].map(number).to_numpy(np.int64)
    return model._replace(temperature=fit_temperature(np.array(left_out["z"].tolist()), truth))


def predicted(text: Column, model: Model | None) -> Column:
    """A struct of ``lang_pred`` and its probability ``score``.

    Null texts and texts without a letter are ``und`` with score zero, and so is every text
    if there is no model.  Equal texts get equal predictions.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.pandas_udf("lang_pred string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            p = softmax(model.logits(text) / model.temperature)
            found.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(lettered, best(F.coalesce(text, F.lit("")))).otherwise(unknown)
