"""Streaming jobs over a small landing folder, checked against direct batch answers.

The feed lines are made up for the test: re-deliveries, a late delivery,
a broken line, and tags in several cases.
"""

import datetime as dt
import json
import os
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabletalk.schemas import FEED_LINE_SCHEMA
from tabletalk.streaming import jobs, sinks


def post(sid, created, tags, text="Orbit Farmers night", user="ada"):
    return json.dumps({"statusID": sid, "userID": 1, "userName": user, "retweetCount": 0,
                       "favoriteCount": 1, "filteredText": text, "geoLat": 0.0, "geoLon": 0.0,
                       "createdDate": created, "hashTags": tags})


T0 = dt.datetime(2016, 8, 4, 10, 0)
CHUNKS = [
    [("a", 1, T0, post(1, "2016.08.04 10:00:00 +0000", ["MeepleFest2016", "meeplefest2016", "x"])),
     ("a", 2, T0, post(2, "2016.08.04 05:00:00 -0500", ["x"])),
     ("a", 3, T0, '{"statusID": 3, truncated')],
    [("b", 1, T0 + dt.timedelta(hours=30), post(1, "2016.08.04 10:00:00 +0000",
                                                 ["MeepleFest2016", "meeplefest2016", "x"])),
     ("b", 2, T0 + dt.timedelta(hours=50), post(4, "2016.08.04 09:00:00 +0000", ["late"])),
     ("b", 3, T0 + dt.timedelta(hours=51), post(5, "2016.08.06 12:00:00 +0000", ["Y"], "nothing"))],
    [("c", 1, T0 + dt.timedelta(days=5), post(2, "2016.08.04 05:00:00 -0500", ["x"])),
     ("c", 2, T0 + dt.timedelta(days=5), "")],
]


def land(spark, landing, chunks):
    for i, rows in chunks:
        spark.createDataFrame(rows, FEED_LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/{i:03d}")
        time.sleep(0.01)


def run_twice(spark, scratch, start):
    """Land half the files, run, land the rest and run again from the same checkpoint."""
    landing = f"{scratch}/landing"
    land(spark, landing, enumerate(CHUNKS[:2]))
    jobs.run_to_end(start(jobs.feed_stream(spark, f"{landing}/*", 1)))
    land(spark, landing, [(2, CHUNKS[2])])
    jobs.run_to_end(start(jobs.feed_stream(spark, f"{landing}/*", 1)))


def test_ingest_and_quarantine(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.start_ingest(s, f"{scratch}/posts", f"{scratch}/q",
                                                          f"{scratch}/ck"))
    posts = jobs.read_ingested(spark, f"{scratch}/posts")
    assert sorted((r.file_name, r.line_no) for r in posts.collect()) == [
        ("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3), ("c", 1)]
    assert {str(r.createdDay) for r in posts.collect()} == {"2016-08-04", "2016-08-06"}
    rejects = jobs.read_quarantine(spark, f"{scratch}/q")
    assert sorted((r.file_name, r.reason) for r in rejects.collect()) == [
        ("a", "malformed_json"), ("c", "malformed_json")]


def test_ingest_reads_the_feed_once(spark, scratch):
    """The posts and the quarantine come from one reading and one parse of the feed."""
    land(spark, f"{scratch}/landing", enumerate(CHUNKS))
    queries = jobs.start_ingest(jobs.feed_stream(spark, f"{scratch}/landing/*", 1), f"{scratch}/posts",
                                f"{scratch}/q", f"{scratch}/ck")
    jobs.run_to_end(queries)
    assert sum(p.numInputRows for q in queries for p in q.recentProgress) == sum(map(len, CHUNKS))
    assert jobs.read_ingested(spark, f"{scratch}/posts").count() == 6
    rejects = jobs.read_quarantine(spark, f"{scratch}/q")
    assert sorted(tuple(r) for r in rejects.collect()) == [
        ("post", "a", 3, '{"statusID": 3, truncated', "malformed_json"), ("post", "c", 2, "", "malformed_json")]


def test_ingest_before_anything_has_landed(spark, scratch):
    os.mkdir(f"{scratch}/landing")
    jobs.run_to_end(jobs.start_ingest(jobs.feed_stream(spark, f"{scratch}/landing"), f"{scratch}/posts",
                                      f"{scratch}/q", f"{scratch}/ck"))
    assert jobs.read_ingested(spark, f"{scratch}/posts").count() == 0
    assert jobs.read_quarantine(spark, f"{scratch}/q").count() == 0


def test_daily_counts_dedupe_and_lateness(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.start_daily_hashtag_counts(s, f"{scratch}/c", f"{scratch}/ck"))
    got = {tuple(r) for r in jobs.read_daily_hashtag_counts(spark, f"{scratch}/c").collect()}
    assert got == {("meeplefest2016", "2016.08.04", 1), ("x", "2016.08.04", 2), ("y", "2016.08.06", 1)}


def test_top_hashtags_count_each_post_once(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.start_first_deliveries(s, f"{scratch}/c", f"{scratch}/ck"))
    got = [tuple(r) for r in jobs.read_top_hashtags(spark, f"{scratch}/c", 10).collect()]
    assert got == [(1, "x", 2), (2, "late", 1), (3, "MeepleFest2016", 1), (4, "meeplefest2016", 1),
                   (5, "Y", 1)]


def test_first_deliveries_hold_nothing_in_memory(spark, scratch):
    """Posts are remembered in the stored table, so the job's memory does not grow with the feed."""
    land(spark, f"{scratch}/landing", enumerate(CHUNKS))
    queries = jobs.start_first_deliveries(
        jobs.feed_stream(spark, f"{scratch}/landing/*", 1), f"{scratch}/c", f"{scratch}/ck")
    jobs.run_to_end(queries)
    assert [len(p.stateOperators) for q in queries for p in q.recentProgress if p.numInputRows] == [0, 0, 0]
    assert jobs.read_first_deliveries(spark, f"{scratch}/c").count() == 4


def test_tags_come_from_the_first_delivery(spark, scratch):
    """Re-deliveries with other tags, in one micro-batch and read four days out of order."""
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    created = "2016.08.04 10:00:00 +0000"
    chunks = [[("b", 2, at(2), post(1, created, ["second"])), ("b", 1, at(2), post(1, created, ["first"])),
               ("b", 3, at(96), post(2, created, ["late"])), ("b", 4, at(96), post(3, created, ["too", "late"]))],
              [("a", 1, at(1), post(2, created, ["backlog"]))]]
    land(spark, f"{scratch}/landing", enumerate(chunks))
    jobs.run_to_end(jobs.start_first_deliveries(
        jobs.feed_stream(spark, f"{scratch}/landing/*", 1), f"{scratch}/c", f"{scratch}/ck"))
    tags = {r.hashTag for r in jobs.read_top_hashtags(spark, f"{scratch}/c", 10).collect()}
    assert tags == {"first", "backlog", "too", "late"}
    jobs.run_to_end(jobs.start_daily_hashtag_counts(
        jobs.feed_stream(spark, f"{scratch}/landing/*", 1), f"{scratch}/d", f"{scratch}/ck_d"))
    daily = {tuple(r) for r in jobs.read_daily_hashtag_counts(spark, f"{scratch}/d").collect()}
    assert daily == {("first", "2016.08.04", 1), ("backlog", "2016.08.04", 1)}


def test_latest_mentions_keep_every_delivery(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.start_latest_mentions(s, "orbit%night", 3, f"{scratch}/m",
                                                                   f"{scratch}/ck"))
    got = [(r.statusID, r.createdDate) for r in jobs.read_latest_mentions(spark, f"{scratch}/m", 3).collect()]
    assert got == [(1, "2016.08.04 10:00:00 +0000"), (1, "2016.08.04 10:00:00 +0000"),
                   (4, "2016.08.04 09:00:00 +0000")]


def test_reject_counts_per_hour(spark, scratch):
    run_twice(spark, scratch, lambda s: jobs.start_reject_counts(s, f"{scratch}/q", f"{scratch}/c",
                                                                 f"{scratch}/ck"))
    got = {tuple(r) for r in jobs.read_reject_counts(spark, f"{scratch}/c").collect()}
    assert got == {(T0, "malformed_json", 1), (T0 + dt.timedelta(days=5), "malformed_json", 1)}


def test_rejects_are_found_in_one_pass(spark, scratch):
    """The quarantine and the counts come from one reading of the feed."""
    land(spark, f"{scratch}/landing", enumerate(CHUNKS))
    queries = jobs.start_reject_counts(
        jobs.feed_stream(spark, f"{scratch}/landing/*", 1), f"{scratch}/q", f"{scratch}/c", f"{scratch}/ck")
    jobs.run_to_end(queries)
    assert sum(p.numInputRows for q in queries for p in q.recentProgress) == sum(map(len, CHUNKS))
    rejects = jobs.read_quarantine(spark, f"{scratch}/q")
    assert sorted(tuple(r) for r in rejects.collect()) == [
        ("post", "a", 3, '{"statusID": 3, truncated', "malformed_json"), ("post", "c", 2, "", "malformed_json")]


def stop_after_first_batch(queries):
    deadline = time.time() + 60
    while time.time() < deadline and not all(q.lastProgress or not q.isActive for q in queries):
        time.sleep(0.05)
    for q in queries:
        q.stop()


def test_stop_in_the_middle_then_resume(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, enumerate(CHUNKS))

    def start_all():
        lines = jobs.feed_stream(spark, f"{landing}/*", 1)
        return (jobs.start_ingest(lines, f"{scratch}/posts", f"{scratch}/q", f"{scratch}/ck_i")
                + jobs.start_daily_hashtag_counts(lines, f"{scratch}/c", f"{scratch}/ck_c"))

    stop_after_first_batch(start_all())
    jobs.run_to_end(start_all())
    posts = jobs.read_ingested(spark, f"{scratch}/posts")
    assert sorted((r.file_name, r.line_no) for r in posts.collect()) == [
        ("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 3), ("c", 1)]
    assert jobs.read_quarantine(spark, f"{scratch}/q").count() == 2
    got = {tuple(r) for r in jobs.read_daily_hashtag_counts(spark, f"{scratch}/c").collect()}
    assert got == {("meeplefest2016", "2016.08.04", 1), ("x", "2016.08.04", 2), ("y", "2016.08.06", 1)}


@pytest.mark.parametrize("snapshot_every", [2, 100])
def test_daily_counts_are_right_after_every_batch(spark, scratch, monkeypatch, snapshot_every):
    """Random deliveries in random order, so that later batches bring earlier deliveries."""
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", snapshot_every)
    pick = random.Random(snapshot_every)
    seen = []
    for n in range(5):
        rows = []
        for line_no in range(12):
            hours, sid, tags = pick.randint(0, 60), pick.randint(1, 6), pick.sample(["a", "B", "c", "C"], pick.randint(0, 3))
            rows.append((f"f{n}", line_no, T0 + dt.timedelta(hours=hours), post(sid, "2016.08.04 10:00:00 +0000", tags)))
            seen.append((sid, hours, f"f{n}", line_no, {t.lower() for t in tags}))
        land(spark, f"{scratch}/landing", [(n, rows)])
        jobs.run_to_end(jobs.start_daily_hashtag_counts(
            jobs.feed_stream(spark, f"{scratch}/landing/*", 1), f"{scratch}/c", f"{scratch}/ck"))
        firsts = {sid: min(r[1:] for r in seen if r[0] == sid) for sid, *_ in seen}
        want = Counter(t for hours, _, _, tags in firsts.values() if hours <= 48 for t in tags)
        got = {(r.hashTag, r["count"]) for r in jobs.read_daily_hashtag_counts(spark, f"{scratch}/c").collect()}
        assert got == set(want.items())


def test_a_replayed_batch_counts_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    write = sinks.batch_log_writer(f"{scratch}/t", lambda log: log.groupBy("k").agg(F.sum("n").alias("n")))
    for batch_id in (0, 0, 1, 1, 2, 2):
        write(spark.createDataFrame([("x", 1)], "k string, n long"), batch_id)
    log = sinks.read_batch_log(spark, f"{scratch}/t", spark.createDataFrame([], "k string, n long").schema)
    assert sorted(tuple(r) for r in log.collect()) == [("x", 1, 2), ("x", 2, 1)]
