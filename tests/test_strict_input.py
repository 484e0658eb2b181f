"""Feed lines and replies must be one JSON value; open date ranges; split reading; no location cap."""

import json

import pytest
from pyspark.sql import functions as F

from tabletalk.functions.dates import text_day_bounds
from tabletalk.operators.posts import posts_in_range
from tabletalk.operators.ranking import count_order, top_k_ranked
from tabletalk.plans import reports
from tabletalk.sources.feeds import parse_account_lines, parse_post_lines, read_posts
from tabletalk.sources.replies import build_gazetteer, build_status_texts

POST = {"statusID": 1, "userID": 2, "userName": "ann", "retweetCount": 0, "favoriteCount": 0, "filteredText": "hi",
        "geoLat": 0.5, "geoLon": 0.0, "createdDate": "2016.08.05 10:00:00 +0000", "hashTags": ["A"]}
ACCOUNT = {"twitterID": 1, "userName": "Ann", "screenName": "ann", "followersCount": 1, "friendsCount": 1,
           "statusesCount": 1, "userType": "OTHER", "location": "Town"}


# Deliberately damaged variants, made up for the test.
def spoiled(good: str) -> list[str]:
    return [f"{good} xyz", f"{good}{good}", f"{good},{good}", f"{good}}}", good.replace('"', "'"), f"[{good}]", "", " "]


@pytest.mark.parametrize("parse,record", [(parse_post_lines, POST), (parse_account_lines, ACCOUNT)])
def test_line_is_one_object(spark, parse, record):
    good = json.dumps(record)
    lines = [good, f"  {good} ", *spoiled(good)]
    if record is POST:
        lines += [good.replace("0.5", "NaN"), good.replace("0.5", "Infinity")]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, line string")
    reasons = [r.reason for r in parse(df).orderBy("n").collect()]
    assert reasons == [None, None] + ["malformed_json"] * (len(lines) - 2)


def test_reply_is_one_value(spark):
    place = json.dumps({"status": "OK", "results": [{"formatted_address": "Town", "geometry": {"location": {"lat": 1, "lng": 2}}}]})
    text = json.dumps([{"id": 7, "text": "hi"}])
    replies = lambda good, key: spark.createDataFrame([(i, x) for i, x in enumerate([good, f"{good} x", good + good])], f"{key}, body string")
    assert {r.query for r in build_gazetteer(replies(place, "query int").withColumn("query", F.col("query").cast("string"))).collect()} == {"0", "Town"}
    assert build_status_texts(replies(text, "requested_id long").filter("requested_id > 0")).count() == 0
    assert build_status_texts(replies(text, "requested_id long")).count() == 1


def test_open_date_ranges(spark):
    rows = [tuple({**POST, "statusID": i, "createdDate": d}.values()) for i, d in enumerate(
        ["2016.08.05 10:00:00 +0000", "0999.01.02 00:00:00 +0000", "9998.12.30 00:00:00 +0000"])]
    posts = spark.createDataFrame(rows, "statusID long, userID long, userName string, retweetCount int, favoriteCount int, "
                                        "filteredText string, geoLat double, geoLon double, createdDate string, hashTags array<string>")
    ids = lambda a, b: {r.statusID for r in posts_in_range(posts, a, b).select("statusID").collect()}
    assert ids("0001.01.01", "9999.12.31") == {0, 1, 2}
    assert ids("0999.01.02", "0999.01.02") == {1}
    import datetime as dt
    assert text_day_bounds(dt.date.min, dt.date.max) == ("", "~")


def test_one_large_file_is_read_in_splits(spark, scratch):
    path = f"{scratch}/posts.jsonl"
    with open(path, "w") as out:
        out.writelines(json.dumps({**POST, "statusID": i}) + "\n" for i in range(3000))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        read = read_posts(spark, path)
        assert read.select(F.spark_partition_id()).distinct().count() > 3
        assert read.select("statusID").distinct().count() == read.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_every_location_counts(spark):
    accounts = spark.range(2500).select(F.concat(F.lit("Town "), "id").alias("location"))
    places = spark.range(2500).select(F.concat(F.lit("Town "), "id").alias("query"), F.lit("Here").alias("address"),
                                      F.lit(1.0).alias("geoLat"), F.lit(2.0).alias("geoLon"))
    assert [(r.location, r["count"]) for r in reports.top_locations(accounts, places).collect()] == [("Here", 2500)]


def test_ungrouped_ranking_is_cut_first(spark):
    counts = spark.range(5000).select(F.col("id").cast("string").alias("tag"), F.col("id").alias("count"))
    ranked = top_k_ranked(counts, count_order("tag"), 1001)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")
    assert ranked.count() == 1001


def test_bare_numbers_keep_their_written_form(spark):
    """The text quotes a key of its own, made up to mislead a search for it."""
    line = ('{"statusID":1,"userID":2,"userName" : 1e5,"retweetCount":0,"favoriteCount":0,"filteredText":1.50,'
            '"geoLat":0,"geoLon":0,"createdDate":"2016.01.01 00:00:00 +0000","hashTags":["\\"userName\\": 7"]}')
    row = parse_post_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert (row.reason, row.userName, row.filteredText) == (None, "1e5", "1.50")
