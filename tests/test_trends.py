"""Bursts, topics, gaps and versions valid at a time, against plain searches."""

import datetime as dt
import itertools
import math
import random

import pytest

from tabletalk.operators import history, trends

DAY = dt.date(2016, 1, 1)


def posts_of(spark, rows):
    return spark.createDataFrame([(DAY + dt.timedelta(d), tags) for d, tags in rows], "createdDay date, hashTags array<string>")


@pytest.mark.parametrize("seed", range(60))
def test_runs_equal_a_search_over_all_of_them(seed):
    pick = random.Random(seed)
    scores = [pick.choice([-3, -1, 0, 1, 2, 5]) for _ in range(8)]
    days = [i for i in range(8) if scores[i] > 0 or pick.random() < 0.3]
    gaps = [float(sum(scores[a + 1:b])) for a, b in zip([-1, *days], days)]
    found = trends.best_runs(days, [float(scores[d]) for d in days], gaps, 2.0)
    value = lambda runs: (sum(sum(scores[a:b + 1]) - 2 for a, b in runs), -sum(b - a + 1 for a, b in runs))
    spans = [(a, b) for a in range(8) for b in range(a, 8)]
    best = max(value(c) for n in range(4) for c in itertools.combinations(spans, n)
               if all(x[1] + 1 < y[0] for x, y in zip(c, c[1:])))
    assert value([(days[a], days[b]) for a, b in found]) == best


def test_bursts_of_one_tag(spark):
    rows = [(d, ["Fair"] if 10 <= d <= 12 or i == 0 and d % 9 == 0 else ["x", "X"]) for d in range(30) if d != 20 for i in range(20)]
    found = trends.hashtag_bursts(posts_of(spark, rows)).collect()
    assert [(r.hashTag, (r.first_day - DAY).days, (r.last_day - DAY).days, r.posts) for r in found] == [("fair", 10, 12, 60)]
    uses = sum(t == ["Fair"] for _, t in rows)
    assert found[0].weight == pytest.approx(60 * math.log(2)) and uses == 64
    assert trends.hashtag_bursts(posts_of(spark, [])).count() == 0


def plain_communities(rows, min_posts=3, rounds=50):
    tags = [{t.lower() for t in r} for r in rows]
    n = {t: sum(t in r for r in tags) for r in tags for t in r}
    links = {}
    for a, b in itertools.permutations(sorted(n), 2):
        w = sum(a in r and b in r for r in tags)
        if w >= min_posts and w * len(tags) > 2 * n[a] * n[b]:
            links.setdefault(a, {})[b] = w
    label = {t: t for t in links}
    for _ in range(rounds):
        new = {}
        for t, near in links.items():
            votes = {label[t]: max(near.values())}
            for other, w in near.items():
                votes[label[other]] = votes.get(label[other], 0) + w
            new[t] = min(votes, key=lambda v: (-votes[v], v))
        if new == label:
            break
        label = new
    return {(t, label[t], sum(v == label[t] for v in label.values())) for t in label}


def test_communities_equal_plain_label_propagation(spark):
    pick = random.Random(5)
    topics = [["Dice", "cards", "board", "meeple"], ["paint", "mini", "brush"], ["con", "hall", "badge", "queue", "fair"]]
    rows = [pick.sample(t := pick.choice(topics), pick.randint(1, len(t))) + pick.choices(["fun", "DICE", "new"], k=pick.randint(0, 1))
            for _ in range(300)]
    found = trends.hashtag_communities(posts_of(spark, [(0, r) for r in rows]).repartition(7))
    assert {tuple(r) for r in found.collect()} == plain_communities(rows)


def test_gaps_cross_hours(spark):
    at = [dt.datetime(2016, 1, 1, 0, 0), dt.datetime(2016, 1, 1, 0, 31), dt.datetime(2016, 1, 1, 0, 59, 59),
          dt.datetime(2016, 1, 1, 1, 20), dt.datetime(2016, 1, 1, 5, 0, 30), dt.datetime(2016, 1, 1, 5, 30, 30)]
    found = trends.gaps_between(spark.createDataFrame([(a,) for a in at * 2], "at timestamp")).collect()
    assert {(r.gap_start, r.gap_end, r.minutes) for r in found} == {(at[0], at[1], 31), (at[3], at[4], 220)}


def test_versions_valid_at_the_time(spark):
    pick = random.Random(8)
    start = dt.datetime(2016, 1, 1)
    versions = [(pick.randint(0, 3), start + dt.timedelta(days=pick.randint(0, 400)), n, n) for n in range(60)]
    events = [(pick.randint(0, 4), start + dt.timedelta(days=pick.randint(-20, 500)), i) for i in range(300)]
    periods = history.valid_periods(spark.createDataFrame(versions, "k long, valid_from timestamp, line_no long, v long"), "k", ["line_no"])
    got = history.join_as_of(spark.createDataFrame(events, "k long, at timestamp, i long"), "at", periods, "k", ["v"])
    want = {}
    for k, at, i in events:
        valid = [(f, n) for vk, f, n, _ in versions if vk == k and f <= at]
        want[i] = max(valid)[1] if valid else None
    assert {r.i: r.v for r in got.collect()} == want and got.count() == len(events)
    assert history.join_as_of(spark.createDataFrame([], "k long, at timestamp"), "at", periods, "k", ["v"]).count() == 0


def test_versions_repeated_per_period_are_not_broadcast(spark):
    versions = spark.createDataFrame([(1, dt.datetime(2000, 1, 1), 1, 7)], "k long, valid_from timestamp, line_no long, v long")
    events = spark.createDataFrame([(1, dt.datetime(2016, 1, 1))], "k long, at timestamp")
    periods = history.valid_periods(versions, "k", ["line_no"])
    got = history.join_as_of(events, "at", periods, "k", ["v"])
    assert [r.v for r in got.collect()] == [7]
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
