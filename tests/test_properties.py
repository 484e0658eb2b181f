"""Laws that hold for any input, checked on generated posts and on the stored tables."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabletalk.operators.hashtags import hashtag_counts, hashtag_summary_rows
from tabletalk.plans import author_queries, location_queries, reports
from tabletalk.schemas import POST_SCHEMA

TAGS = st.sampled_from(["a", "A", "b", "B", "#c", "dé", "e_f", "%"])
POST = st.tuples(st.lists(TAGS, max_size=5), st.integers(0, 40), st.sampled_from(["+0000", "-0500", "+0530"]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def make_posts(spark, specs):
    rows = []
    for i, (tags, day, offset) in enumerate(specs):
        date = (dt.date(2016, 1, 1) + dt.timedelta(days=day)).strftime("%Y.%m.%d")
        rows.append((1000 + i, 1, "u", 1, 1, "t", 0.0, 0.0, f"{date} 12:00:00 {offset}", tags))
    return spark.createDataFrame(rows, POST_SCHEMA)


@SETTINGS
@given(st.lists(POST, max_size=12), st.integers(1, 4))
def test_summary_law(spark, specs, k):
    posts = make_posts(spark, specs)
    got = [tuple(r) for r in reports.hashtag_summary(posts, "2016.01.01", "2016.12.31", k).collect()]
    counts = Counter(t for tags, _, _ in specs for t in tags)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].lower(), kv[0]))[:k]
    assert got[0] == ("All HashTags", len(counts))
    assert got[1:-1] == ranked
    assert got[-1] == ("Other HashTags", sum(counts.values()) - sum(c for _, c in ranked))


@SETTINGS
@given(st.lists(POST, max_size=12))
def test_summary_does_not_depend_on_partitioning(spark, specs):
    posts = make_posts(spark, specs)
    one = hashtag_summary_rows(hashtag_counts(posts.coalesce(1)), 3).collect()
    many = hashtag_summary_rows(hashtag_counts(posts.repartition(7)), 3).collect()
    assert Counter(map(tuple, one)) == Counter(map(tuple, many))


def test_uncapped_resolution_keeps_every_located_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    resolved = location_queries.resolved_location_counts(spark, root)
    located = location_queries.location_counts(spark, root)
    assert resolved.agg({"count": "sum"}).first()[0] == located.agg({"count": "sum"}).first()[0]


def test_quoted_parameters_stay_text(spark, data_dir):
    posts = spark.read.parquet(f"{data_dir}/sf0.001/posts.parquet")
    accounts = spark.read.parquet(f"{data_dir}/sf0.001/gamer_accounts.parquet")
    # a made-up injection attempt: it must be compared as text, matching nothing
    hostile = author_queries.sql_user_engagement_of(posts, accounts, "9999' OR '1'='1", "9999\\")
    assert hostile.count() == 0
    plain = author_queries.sql_user_engagement_of(posts, accounts)
    assert plain.count() == author_queries.user_engagement(spark, f"{data_dir}/sf0.001").count()
