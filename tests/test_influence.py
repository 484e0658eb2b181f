"""Mention scores against a direct linear solve."""

import numpy as np
import pytest

from tabletalk.operators.influence import influence, mention_accounts, mention_links


def solved(names, links):
    n = len(names)
    follow = np.zeros((n, n))
    for source, target in links:
        follow[names.index(target), names.index(source)] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))


@pytest.mark.parametrize("seed", range(2))
def test_scores_equal_a_linear_solve(spark, seed):
    random = np.random.default_rng(seed)
    names = [f"a{i}" for i in range(30)]
    links = {(names[i], names[j]) for i, j in random.integers(0, 30, (50 + 300 * seed, 2)) if i != j and i % 4}
    found = influence(spark.createDataFrame([(n,) for n in names], "account string"),
                      spark.createDataFrame(sorted(links), "source string, account string")).collect()
    want = dict(zip(names, solved(names, links)))
    assert len(found) == 30 and sum(r.score for r in found) == pytest.approx(1)
    for r in found:
        assert r.score == pytest.approx(want[r.account], rel=1e-6)
        assert r.mentioned_by == sum(target == r.account for _, target in links)


def test_mentions_are_read_from_texts(spark):
    posts = spark.createDataFrame([("Ann", "hi @BOB, @bob and x@carl _@dora @ann @é @eve_1."), ("zed", "alone")],
                                  "userName string, filteredText string")
    assert {tuple(r) for r in mention_links(posts).collect()} == {("ann", "bob"), ("ann", "eve_1")}
    assert {r.account for r in mention_accounts(posts).collect()} == {"ann", "bob", "eve_1", "zed"}
    assert influence(mention_accounts(posts.limit(0)), mention_links(posts.limit(0))).count() == 0
