"""Physical plans: no Python evaluation, pushed filters, early top-k cuts, one JSON parse."""

import pytest

from tabletalk.plans import (author_queries, feed_queries, hashtag_queries, location_queries,
                             post_queries, reports)
from tabletalk.sources.feeds import parse_post_lines, valid_posts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [post_queries.latest_mentions, post_queries.author_activity, author_queries.top_users_by_engagement,
           author_queries.user_engagement, hashtag_queries.hashtag_summary, hashtag_queries.hashtag_daily_counts,
           hashtag_queries.hashtag_cooccurrence, location_queries.top_locations,
           feed_queries.rejected_reason_counts]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, data_dir, query):
    text = plan(query(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_date_range_reaches_the_scan(spark, data_dir):
    text = plan(hashtag_queries.hashtag_counts(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(createdDate), GreaterThanOrEqual(createdDate,2015.12.30)" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = post_queries.post_engagement(spark, f"{data_dir}/sf0.001")
    assert "ReadSchema: struct<statusID:bigint,userName:string,retweetCount:int,favoriteCount:int>" in plan(df)


def test_latest_is_a_top_k_not_a_sort(spark, data_dir):
    text = plan(post_queries.latest_mentions(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_per_category_top_k_is_cut_before_the_window(spark, data_dir):
    df = author_queries.top_users_per_category_all(spark, f"{data_dir}/sf0.001")
    assert "WindowGroupLimit" in plan(df)


def test_posts_are_aggregated_before_joining_authors(spark, data_dir):
    from tests import fixtures
    df = reports.top_users_by_engagement(fixtures.posts(spark), fixtures.accounts(spark))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.index("Join Inner")
    assert "Aggregate [userName" in text[join_at:]


def test_each_line_is_parsed_once(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/status_lines.parquet")
    assert plan(valid_posts(parse_post_lines(lines))).count("from_json") == 1


def test_summary_scans_posts_once(spark, data_dir):
    df = hashtag_queries.hashtag_summary(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert final.count("ReusedExchange") >= 1


def test_validated_reports_prune_days_and_columns(spark, data_dir, scratch):
    table = f"{scratch}/posts"
    feed_queries.ingest_post_feed(spark.read.parquet(f"{data_dir}/sf0.001/status_lines.parquet"),
                                  table, f"{scratch}/q")
    posts = feed_queries.read_ingested_posts(spark, table)
    text = plan(reports.hashtag_summary(posts, "2016.03.01", "2016.03.31", validated=True))
    assert "PartitionFilters: [isnotnull(createdDay" in text
    assert "ReadSchema: struct<hashTags:array<string>>" in text


@pytest.mark.parametrize("query", [post_queries.author_activity, post_queries.hydrated_mentions,
                                   hashtag_queries.hashtag_summary_per_category], ids=lambda q: q.__name__)
def test_posts_are_scanned_at_most_once(spark, data_dir, query):
    initial = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [initial.apply(i).toString() for i in range(initial.size())]
    assert sum("filteredText" in s for s in scans) <= 1
