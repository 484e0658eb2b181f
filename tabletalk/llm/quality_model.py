"""Text quality learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: only good texts carry labels, and the unlabelled web text is a
mix of good and bad in an unknown proportion.  The proportion is estimated first; a linear
model over binned text features then minimises the non-negative unbiased risk, in which the
part of the unlabelled loss that good texts explain is taken off, but never below zero.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.llm.common import labelled_sample
from tabletalk.llm.quality_rules import STOP_WORDS, SYMBOLS

FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "other_marks", "same_as_last",
            "new_words", "stop_words", "line_words")
BINS = 12
STRETCH = 50


def features(text: str) -> list[float]:
    """The values named in FEATURES for one whole text."""
    tokens = text.split()
    n = len(tokens)
    if not n:
        return [0.0] * len(FEATURES)
    letters = len(text) - text.count(" ")
    stretches = [tokens[i:i + STRETCH] for i in range(0, n, STRETCH)]
    return [
        float(np.log1p(n)),
        letters / n,
        sum(map(text.count, SYMBOLS)) / n,
        len(re.findall("[A-Z]", text)) / letters,
        len(re.findall("[0-9]", text)) / letters,
        sum(map(text.count, "!?;:()[]{}=_~^")) / n,
        sum(a == b for a, b in zip(tokens, tokens[1:])) / n,
        sum(len(set(s)) for s in stretches) / n,
        sum(t in _STOP for t in tokens) / n,
        n / (text.count("\n") + 1),
    ]


_STOP = frozenset(STOP_WORDS)


class Model(NamedTuple):
    edges: np.ndarray  # feature x inner bin edge
    weights: np.ndarray  # feature x bin
    offset: float
    prior: float  # estimated share of good texts among unlabelled ones

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        total = np.full(len(x), self.offset)
        for k, edges in enumerate(self.edges):
            total += self.weights[k, np.searchsorted(edges, x[:, k])]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts in the unlabelled ones, from scores that rank good texts higher.

    Above any cut, unlabelled texts are at least as frequent as the good ones among them, so
    the smallest ratio of the two tails bounds the share; cuts keep a tenth of the good.
    Two standard errors are added, since the smallest of many ratios is low by chance.
    """
    bounds = []
    for cut in np.quantile(good, np.linspace(0.0, 0.9, 46)):
        g, u = max((good >= cut).mean(), 1 / len(good)), max((unlabelled >= cut).mean(), 1 / len(unlabelled))
        error = np.sqrt((1 - g) / (g * len(good)) + (1 - u) / (u * len(unlabelled)))
        bounds.append(u / g * (1 + 2 * error))
    return float(np.clip(min(bounds), 0.05, 0.99))


def _descend(gradient, size: int, steps: int = 600, rate: float = 0.05) -> np.ndarray:
    """Adam with full-batch gradients."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def fit(good: np.ndarray, unlabelled: np.ndarray) -> Model:
    """Estimate the class prior, then minimise the non-negative risk with the sigmoid loss.

    That loss is bounded.  With an unbounded one, a prior that is two points too high already
    takes off more loss than the bad texts cause, and their scores rise to make up for it.
    """
    both = np.concatenate([good, unlabelled])
    penalty = 10 / len(both)
    edges = np.quantile(both, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    # Bad texts are rare, so the outer bins need cuts further out than even shares give.
    edges[:, 0], edges[:, -1] = np.quantile(both, 0.03, axis=0), np.quantile(both, 0.97, axis=0)
    edges = np.sort(edges, axis=1)

    def one_hot(x: np.ndarray) -> np.ndarray:
        hot = np.zeros((len(x), len(FEATURES) * BINS + 1))
        for k in range(len(FEATURES)):
            hot[np.arange(len(x)), k * BINS + np.searchsorted(edges[k], x[:, k])] = 1
        hot[:, -1] = 1
        return hot

    p, u = one_hot(good), one_hot(unlabelled)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def labelled_or_not(w: np.ndarray) -> np.ndarray:
        a, b = p[::2], u[::2]
        return a.T @ (sigmoid(a @ w) - 1) / len(a) + b.T @ sigmoid(b @ w) / len(b) + penalty * w

    # The first scores only rank texts; the rows they were not fitted to give the prior.
    w = _descend(labelled_or_not, p.shape[1])
    prior = estimate_prior(p[1::2] @ w, u[1::2] @ w) if min(len(p), len(u)) > 1 else 0.5

    def risk_gradient(w: np.ndarray) -> np.ndarray:
        sp, su = sigmoid(p @ w), sigmoid(u @ w)
        as_good = prior * p.T @ (sp * (1 - sp)) / len(p)
        bad = u.T @ (su * (1 - su)) / len(u) - as_good
        if su.mean() < prior * sp.mean():  # the estimate overfits: step back instead of below zero
            return -bad
        return bad - as_good + penalty / 10 * w

    w = _descend(risk_gradient, p.shape[1])
    return Model(edges, w[:-1].reshape(len(FEATURES), BINS), float(w[-1]), prior)


def _features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    return measured(F.coalesce(text, F.lit("")))


def train(spark: SparkSession, texts: DataFrame, trust: DataFrame, per_class: int = 15000) -> Model | None:
    """Fit on ``texts`` (``doc_id``, ``text``) by ``trust``: ``doc_id`` and ``good``, which is
    true for trusted texts and false for unlabelled ones.

    At most about ``per_class`` rows of either kind are used.  None if either kind is missing.
    """
    _, sample = labelled_sample(spark, texts, trust, "good", per_class)
    table = sample.select("good", _features(F.col("text")).alias("x")).toPandas()
    good = table["good"].to_numpy(bool)
    if good.all() or not good.any():
        return None
    x = np.array(table["x"].tolist(), float)
    return fit(x[good], x[~good])


def scores(text: Column, model: Model | None) -> Column:
    """Probability that a text is good.

    Null and empty texts are scored as texts without words; equal texts score alike; without
    a model every score is one half.
    """
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        x = np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))
        return pd.Series(model.score(x))

    return scored(F.coalesce(text, F.lit("")))
