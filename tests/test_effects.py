"""Effects of tags against a direct least-squares solution."""

import numpy as np
import pytest

from tabletalk.operators.effects import additive_effects, hashtag_effect

SCHEMA = "userID long, favoriteCount int, retweetCount int, hashTags array<string>"


def solved(rows, penalty):
    """Factor and number of posts per tag, from the stacked equations of all posts and penalties."""
    rows = [(u, f, r, {t.lower() for t in tags}) for u, f, r, tags in rows if f >= 0 and r >= 0]
    authors, tags = sorted({r[0] for r in rows}), sorted(set().union(*(r[3] for r in rows)))
    seen = np.array([[1.0] + [u == a for a in authors] + [t in own for t in tags] for u, _, _, own in rows])
    held = np.sqrt(penalty) * np.eye(seen.shape[1])[1:]
    value = np.log([1.0 + f + r for _, f, r, _ in rows])
    best = np.linalg.lstsq(np.vstack([seen, held]), np.append(value, np.zeros(len(held))), rcond=None)[0]
    counts = seen.sum(axis=0)
    return {t: (counts[i], np.exp(best[i])) for i, t in enumerate(tags, 1 + len(authors))}


@pytest.mark.parametrize("penalty", [10.0, 0.5])
def test_factors_equal_least_squares(spark, penalty):
    random = np.random.default_rng(int(penalty))
    names = ["Dice", "dice", "#", "@7", "", "meeple", "é", "solo"]
    rows = [(int(random.integers(0, 9)) ** 2, int(random.integers(-1, 50)), int(random.integers(0, 9)),
             [names[i] for i in random.integers(0, len(names), random.integers(0, 5))]) for _ in range(200)]
    rows += rows[:30] + [(7, 2**31 - 1, 2**31 - 1, ["solo", "viral"]), (1, 3, 3, ["alone"])]
    found = {r.hashTag: (r.posts, r.factor) for r in hashtag_effect(spark.createDataFrame(rows, SCHEMA), penalty).collect()}
    want = solved(rows, penalty)
    assert found.keys() == want.keys()
    for tag, (posts, factor) in want.items():
        assert found[tag] == (posts, pytest.approx(factor, rel=1e-8))


def test_posts_without_tags_values_or_rows(spark):
    assert hashtag_effect(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hashtag_effect(spark.createDataFrame([(1, 5, 5, []), (2, -1, 0, ["gone"])], SCHEMA)).count() == 0
    same = hashtag_effect(spark.createDataFrame([(1, 5, 5, ["a"]), (2, 5, 5, ["b"])], SCHEMA)).collect()
    assert {(r.hashTag, r.posts, round(r.factor, 9)) for r in same} == {("a", 1, 1.0), ("b", 1, 1.0)}
    with pytest.raises(ValueError):
        additive_effects(spark.createDataFrame([], "parts array<string>, value double"), "true", 0)


def test_effects_of_all_parts_equal_least_squares(spark):
    random = np.random.default_rng(3)
    rows = [([f"@{random.integers(0, 6)}"] + [f"#{t}" for t in range(4) if random.random() < 0.4], float(random.normal(3))) for _ in range(80)]
    names = sorted({p for parts, _ in rows for p in parts})
    seen = np.array([[1.0] + [p in parts for p in names] for parts, _ in rows])
    held = np.sqrt(2.0) * np.eye(seen.shape[1])[1:]
    best = np.linalg.lstsq(np.vstack([seen, held]), np.append([v for _, v in rows], np.zeros(len(held))), rcond=None)[0]
    found = additive_effects(spark.createDataFrame(rows, "parts array<string>, value double"), "left(part, 1) = '@'", 2.0)
    assert {r.part: (r.n, pytest.approx(r.effect, abs=1e-8)) for r in found.collect()} == {
        p: (seen[:, i + 1].sum(), best[i + 1]) for i, p in enumerate(names)}
