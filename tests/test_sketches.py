"""Approximate queries against exact answers, within their stated error."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabletalk.plans import author_queries, hashtag_queries
from tabletalk.functions.numbers import engagement
from tabletalk.operators.posts import counted_posts, distinct_lower_tags


@pytest.fixture(scope="module")
def counted(spark, data_dir):
    return counted_posts(spark.read.parquet(f"{data_dir}/sf0.01/posts.parquet"))


def test_distinct_tags_per_month(spark, data_dir, counted):
    got = {r.month: r.distinct_tags for r in hashtag_queries.approx_distinct_hashtags(spark, f"{data_dir}/sf0.01").collect()}
    exact = (counted.select(F.date_format("createdDay", "yyyy.MM").alias("m"), F.explode("hashTags").alias("t"))
             .groupBy("m").agg(F.countDistinct("t").alias("n")).collect())
    assert set(got) == {r.m for r in exact}
    for r in exact:
        assert abs(got[r.m] - r.n) <= 0.05 * r.n


def test_distinct_authors_per_tag(spark, data_dir, counted):
    got = {r.hashTag: r.authors for r in hashtag_queries.approx_distinct_authors_per_tag(spark, f"{data_dir}/sf0.01").collect()}
    exact = (counted.select("userID", F.explode(distinct_lower_tags()).alias("t"))
             .groupBy("t").agg(F.countDistinct("userID").alias("n")).collect())
    assert set(got) == {r.t for r in exact}
    for r in exact:
        assert abs(got[r.t] - r.n) <= 0.05 * r.n


def test_heavy_hashtags(spark, data_dir, counted):
    got = {r.hashTag: r.estimate for r in hashtag_queries.approx_top_hashtags(spark, f"{data_dir}/sf0.01").collect()}
    counts = {r.t: r.c for r in counted.select(F.explode("hashTags").alias("t")).groupBy("t")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    for tag, c in counts.items():
        if c >= 0.001 * total:
            assert tag in got
        if c < (0.001 - 0.0002) * total:
            assert tag not in got
    for tag, est in got.items():
        assert counts[tag] - 0.0002 * total <= est <= counts[tag]


@pytest.mark.parametrize("bucket", [4096, 3, 1])
def test_engagement_quantiles(spark, data_dir, counted, monkeypatch, bucket):
    from tabletalk.operators import sketches
    monkeypatch.setattr(sketches, "QUANTILE_BUCKET", bucket)
    got = {r.userType: r for r in author_queries.approx_engagement_quantiles(spark, f"{data_dir}/sf0.01").collect()}
    accounts = spark.read.parquet(f"{data_dir}/sf0.01/gamer_accounts.parquet")
    joined = counted.join(accounts.select("screenName", "userType"),
                          counted["userName"] == accounts["screenName"])
    values = {}
    for r in joined.select("userType", engagement().alias("v")).collect():
        values.setdefault(r.userType, []).append(r.v)
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].posts == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[cat], name)
            target = math.ceil(Decimal(str(q)) * n)
            assert value == vals[target - 1]
