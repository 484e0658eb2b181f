"""Hydration, the JSON document, round trips and the batch job."""

import json

from tabletalk.operators.locations import top_locations, top_locations_document
from tabletalk.plans import feed_queries
from tabletalk.plans.post_queries import hydrated_mentions_of
from tests import fixtures


def test_hydrated_mentions_use_stored_text(spark):
    # made-up lookup replies: one usable, one error object
    replies = spark.createDataFrame(
        [(103, '[{"id": 103, "text": "terraforming mars review #GenCon2016 https://t.invalid/x"}]'),
         (101, '{"errors": [{"code": 144}]}')], "requested_id long, body string")
    got = hydrated_mentions_of(fixtures.posts(spark), replies).collect()
    assert [r.statusID for r in got] == [103, 102, 101]
    assert got[0].statusText.endswith("https://t.invalid/x")
    assert got[2].statusText.endswith("/status/101")


def test_top_locations_document(spark):
    doc = top_locations_document(top_locations(fixtures.accounts(spark), fixtures.gazetteer(spark))).collect()
    assert json.loads(doc[0].document) == {"results": [
        {"location": "London, UK", "count": 3}, {"location": "atlantis", "count": 1},
        {"location": "Not Parseable", "count": 1}, {"location": "Paris, France", "count": 1}]}


def test_export_then_ingest_is_identity(spark, data_dir):
    back = feed_queries.export_posts(spark, f"{data_dir}/sf0.001")
    from tabletalk.operators.posts import counted_posts
    from tabletalk.schemas import POST_FIELDS
    orig = counted_posts(spark.read.parquet(f"{data_dir}/sf0.001/posts.parquet")).select(*POST_FIELDS)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_export_accounts_round_trip(spark, data_dir):
    back = feed_queries.export_accounts(spark, f"{data_dir}/sf0.001")
    orig = spark.read.parquet(f"{data_dir}/sf0.001/gamer_accounts.parquet")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_run_reports_writes_five_folders(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/reports"
    result = feed_queries.run_report_job(
        spark, spark.read.parquet(f"{root}/profile_lines.parquet"),
        spark.read.parquet(f"{root}/status_lines.parquet"), spark.read.parquet(f"{root}/places.parquet"),
        out, tag="MeepleFest2016", term="Orbit Farmers")
    rows = {r.report: (r.path, r.row_count) for r in result.collect()}
    assert rows["top_locations"][0] == "query1"
    assert rows["hashtag_daily_counts"][0] == "query4/MeepleFest2016/2016.01.01/2016.10.31"
    assert rows["latest_mentions"] == ("query5/orbit_farmers/20", 20)
    assert rows["hashtag_summary"][1] == 12
    rerun = feed_queries.run_report_job(
        spark, spark.read.parquet(f"{root}/profile_lines.parquet"),
        spark.read.parquet(f"{root}/status_lines.parquet"), spark.read.parquet(f"{root}/places.parquet"),
        out, tag="MeepleFest2016", term="Orbit Farmers")
    assert {r.report: (r.path, r.row_count) for r in rerun.collect()} == rows


def test_validated_reports_equal_checked_reports(spark, data_dir, scratch):
    from tabletalk.plans import reports
    from tabletalk.schemas import POST_FIELDS
    table = f"{scratch}/posts"
    feed_queries.ingest_post_feed(spark.read.parquet(f"{data_dir}/sf0.01/status_lines.parquet"),
                                  table, f"{scratch}/q")
    ingested = feed_queries.read_ingested_posts(spark, table)
    raw = ingested.select(*POST_FIELDS)
    accounts = spark.read.parquet(f"{data_dir}/sf0.01/gamer_accounts.parquet")
    pairs = [
        (reports.hashtag_summary(ingested, validated=True), reports.hashtag_summary(raw)),
        (reports.top_users_by_engagement(ingested, accounts, validated=True),
         reports.top_users_by_engagement(raw, accounts)),
        (reports.hashtag_daily_counts(ingested, accounts, "MeepleFest2016", tz="America/Chicago", validated=True),
         reports.hashtag_daily_counts(raw, accounts, "MeepleFest2016", tz="America/Chicago")),
        (reports.latest_mentions(ingested, "Orbit Farmers", validated=True),
         reports.latest_mentions(raw, "Orbit Farmers")),
    ]
    for fast, checked in pairs:
        assert [tuple(r) for r in fast.collect()] == [tuple(r) for r in checked.collect()]


def test_run_reports_refuses_bad_segments_before_any_work(spark, data_dir, scratch):
    import os
    import pytest
    root = f"{data_dir}/sf0.001"
    args = (spark, spark.read.parquet(f"{root}/profile_lines.parquet"),
            spark.read.parquet(f"{root}/status_lines.parquet"), spark.read.parquet(f"{root}/places.parquet"))
    for kwargs in ({"tag": ".."}, {"tag": ""}, {"start": "2016.1.1"}):
        out = f"{scratch}/r{len(os.listdir(scratch))}"
        with pytest.raises(ValueError):
            feed_queries.run_report_job(*args, out, **kwargs)
        assert not os.path.exists(out)
