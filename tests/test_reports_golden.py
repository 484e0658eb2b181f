"""The five reports on the hand-made fixture, in report order."""

import pytest

from tabletalk.plans import reports
from tests import fixtures


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_locations(spark):
    got = rows(reports.top_locations(fixtures.accounts(spark), fixtures.gazetteer(spark)))
    assert got == [("London, UK", 3, 51.5, -0.13), ("atlantis", 1, 0.0, 0.0),
                   ("Not Parseable", 1, 0.0, 0.0), ("Paris, France", 1, 48.86, 2.35)]


def test_top_locations_candidate_cap_loses_the_tail(spark):
    got = rows(reports.top_locations(fixtures.accounts(spark), fixtures.gazetteer(spark), candidates=2))
    assert got == [("London, UK", 2, 51.5, -0.13), ("atlantis", 1, 0.0, 0.0)]


def test_top_users_by_engagement(spark):
    got = rows(reports.top_users_by_engagement(fixtures.posts(spark), fixtures.accounts(spark)))
    assert got == [("DESIGNER", "ada", "Ada", 7.5, 2), ("PUBLISHER", "cygames", "Cy Games", 2.0, 1),
                   ("CONVENTION", "expo", "Not Parseable", 3.0, 1)]


def test_repeated_account_multiplies_posts_not_mean(spark):
    acc = fixtures.accounts(spark, fixtures.ACCOUNTS + [fixtures.ACCOUNTS[0]])
    got = rows(reports.top_users_by_engagement(fixtures.posts(spark), acc))
    assert got[0] == ("DESIGNER", "ada", "Ada", 7.5, 4)


def test_hashtag_summary(spark):
    got = rows(reports.hashtag_summary(fixtures.posts(spark)))
    assert got == [("All HashTags", 4), ("GenCon2016", 4), ("boardgames", 3), ("GENCON2016", 1),
                   ("gencon2016", 1), ("Other HashTags", 0)]


def test_hashtag_summary_units_differ(spark):
    got = rows(reports.hashtag_summary(fixtures.posts(spark), k=1))
    assert got == [("All HashTags", 4), ("GenCon2016", 4), ("Other HashTags", 5)]


def test_hashtag_summary_empty_range(spark):
    got = rows(reports.hashtag_summary(fixtures.posts(spark), "2010.01.01", "2010.01.02"))
    assert got == [("All HashTags", 0), ("Other HashTags", 0)]


def test_hashtag_daily_counts(spark):
    got = rows(reports.hashtag_daily_counts(fixtures.posts(spark), fixtures.accounts(spark)))
    assert got == [("DESIGNER", "2016.08.04", 1, 2016, 8, 4), ("DESIGNER", "2016.08.05", 2, 2016, 8, 5),
                   ("OTHER", "2016.08.04", 1, 2016, 8, 4)]


def test_hashtag_daily_counts_in_another_zone(spark):
    got = rows(reports.hashtag_daily_counts(fixtures.posts(spark), fixtures.accounts(spark),
                                            tz="America/Chicago"))
    assert got == [("COMMUNITY", "2016.10.31", 1, 2016, 10, 31), ("DESIGNER", "2016.08.04", 3, 2016, 8, 4),
                   ("OTHER", "2016.08.04", 1, 2016, 8, 4)]


@pytest.mark.parametrize("kwargs, ids", [
    ({}, [103, 102, 101]),
    ({"by": "instant"}, [102, 103, 101]),
    ({"term": "100%"}, [105, 104]),
    ({"term": "it's"}, [106]),
    ({"term": ""}, [106, 105, 103, 102, 108, 107, 101, 104][:20]),
])
def test_latest_mentions(spark, kwargs, ids):
    got = reports.latest_mentions(fixtures.posts(spark), **kwargs).collect()
    assert [r.statusID for r in got] == ids


def test_latest_mentions_embed_address(spark):
    got = reports.latest_mentions(fixtures.posts(spark), "review").collect()
    assert got[0].statusText == "https://publish.twitter.com/oembed?url=https://twitter.com/Ben/status/103"


def test_backslash_in_term_matches_itself(spark):
    p = fixtures.POSTS[0]
    data = [p[:5] + ("path C:\\games\\x",) + p[6:]]
    got = reports.latest_mentions(fixtures.posts(spark, data), "c:\\games").collect()
    assert [r.statusID for r in got] == [101]


@pytest.mark.parametrize("bound", ["2016.1.1", "2016-01-01", "2016.02.30", "", "2016.01.01 '"])
def test_bad_date_bound_raises(spark, bound):
    with pytest.raises(ValueError):
        reports.hashtag_summary(fixtures.posts(spark), bound, "2016.10.31")


def test_reversed_range_is_empty(spark):
    got = rows(reports.top_users_by_engagement(fixtures.posts(spark), fixtures.accounts(spark),
                                               "2016.10.31", "2016.01.01"))
    assert got == []


def test_post_dates_in_another_zone(spark):
    from tabletalk.plans.post_queries import post_dates_of
    got = {r.statusID: (str(r.createdDay), r.shortDate, r.year, r.month, r.day)
           for r in post_dates_of(fixtures.posts(spark), "America/Chicago").collect()}
    assert got[102] == ("2016-08-04", "2016.08.04", 2016, 8, 4)
    assert got[106] == ("2016-10-31", "2016.10.31", 2016, 10, 31)
    utc = {r.statusID: str(r.createdDay) for r in post_dates_of(fixtures.posts(spark)).collect()}
    assert utc[102] == "2016-08-05" and utc[106] == "2016-11-01"


def test_unreadable_dates_give_null_parts(spark):
    from tabletalk.plans.post_queries import post_dates_of
    base = fixtures.POSTS[0]
    bad = ["2016.02.30 10:00:00 +0000", "2016-01-18T21:02:34Z", "2016.2.3 04:10:16 +0000",
           "2016.01.10 06:53:41 EST", "", "2016.04.10", "2016.04.10 10:00:00 +0000\n"]
    rows = [(i,) + base[1:8] + (d, base[9]) for i, d in enumerate(bad)]
    got = post_dates_of(fixtures.posts(spark, rows)).collect()
    assert all(r.createdAt is None and r.createdDay is None and r.shortDate is None for r in got)


def test_term_daily_mentions_in_zone(spark):
    from tabletalk.plans.post_queries import term_daily_mentions_of
    got = {tuple(r) for r in term_daily_mentions_of(fixtures.posts(spark), "terraforming", "America/Chicago").collect()}
    assert got == {("2016.08.04", 3)}


def test_account_stored_three_times_triples_its_daily_counts(spark):
    acc = fixtures.accounts(spark, fixtures.ACCOUNTS + [fixtures.ACCOUNTS[0]] * 2)
    got = rows(reports.hashtag_daily_counts(fixtures.posts(spark), acc))
    assert got == [("DESIGNER", "2016.08.04", 3, 2016, 8, 4), ("DESIGNER", "2016.08.05", 4, 2016, 8, 5),
                   ("OTHER", "2016.08.04", 1, 2016, 8, 4)]
