"""The five reports, as DataFrame functions with explicit parameters.

1. ``top_locations``            where most authors live, after resolving spellings
2. ``top_users_by_engagement``  top authors per category by mean likes + shares
3. ``hashtag_summary``          most used tags with a distinct-tag and remainder row
4. ``hashtag_daily_counts``     posts per category and day carrying one tag
5. ``latest_mentions``          latest posts mentioning a term, with embed links

Each returns a lazy DataFrame sorted in report order; nothing is collected.
The post-based reports read stored posts and keep the counted ones; with
``validated=True`` they take an ingested posts table instead (all rows valid,
``createdAt`` and ``createdDay`` present) and skip that check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletalk.functions.text import embed_url
from tabletalk.operators import locations as loc
from tabletalk.operators.authors import daily_counts_by_id, user_engagement
from tabletalk.operators.hashtags import hashtag_counts, hashtag_summary_rows
from tabletalk.operators.posts import counted_posts, has_hashtag, mentions, posts_in_range, with_day_parts
from tabletalk.operators.ranking import top_k, top_k_ranked
from tabletalk.schemas import (DEFAULT_END, DEFAULT_LOCATIONS_K, DEFAULT_N,
                               DEFAULT_START, DEFAULT_TAG, DEFAULT_TERM, KNOWN_CATEGORIES)

Day = str | dt.date


def top_locations(accounts: DataFrame, gazetteer: DataFrame, candidates: int | None = None,
                  k: int = DEFAULT_LOCATIONS_K) -> DataFrame:
    """Columns: location, count, geoLat, geoLon (rank order)."""
    return loc.top_locations(accounts, gazetteer, candidates, k).drop("rank_no")


def top_users_by_engagement(posts: DataFrame, accounts: DataFrame, start: Day = DEFAULT_START,
                            end: Day = DEFAULT_END, k: int = 10,
                            user_types: list[str] | None = None, validated: bool = False) -> DataFrame:
    """Top k authors of each listed category by mean engagement, in category order.

    The category filter is applied to the accounts before the join.
    Columns: userType, screenName, userName, averageLR, tweetCount.
    """
    types = list(user_types or KNOWN_CATEGORIES)
    counted = posts_in_range(posts, start, end, validated=validated)
    stats = user_engagement(counted, accounts.filter(F.col("userType").isin(types)))
    ranked = top_k_ranked(stats, [F.col("averageLR").desc(), F.col("screenName"), F.col("userName")],
                          k, "rank_no", ["userType"])
    position = F.array_position(F.array(*[F.lit(t) for t in types]), F.col("userType"))
    return (ranked.orderBy(position, "rank_no")
            .select("userType", "screenName", "userName", "averageLR", "tweetCount"))


def top_users_per_category(posts: DataFrame, accounts: DataFrame, start: Day, end: Day,
                           k: int = 10) -> DataFrame:
    """Top k authors by mean engagement in every category present (exact spelling)."""
    stats = user_engagement(posts_in_range(posts, start, end), accounts)
    ranked = top_k_ranked(stats, [F.col("averageLR").desc(), F.col("screenName"), F.col("userName")],
                          k, "rank_no", ["userType"])
    return ranked.select("userType", F.col("rank_no").cast("int"), "screenName", "userName",
                         "averageLR", "tweetCount")


def hashtag_summary(posts: DataFrame, start: Day = DEFAULT_START, end: Day = DEFAULT_END,
                    k: int = 10, validated: bool = False) -> DataFrame:
    """('All HashTags', distinct tags), the top k tags, ('Other HashTags', the rest).

    Columns: hashTag, count, in that row order.
    """
    counts = hashtag_counts(posts_in_range(posts, start, end, validated=validated))
    rows = hashtag_summary_rows(counts, k)
    return rows.orderBy("section", "rank_no").select("hashTag", "count")


def hashtag_daily_counts(posts: DataFrame, accounts: DataFrame, tag: str = DEFAULT_TAG,
                         start: Day = DEFAULT_START, end: Day = DEFAULT_END,
                         tz: str = "UTC", validated: bool = False) -> DataFrame:
    """Posts carrying ``tag`` (any case) per category and day in ``tz``, joined by id.

    Columns: userType, shortDate, count, year, month, day; ordered by userType, day.
    """
    tagged = posts_in_range(posts, start, end, tz, validated).filter(has_hashtag(tag))
    daily = with_day_parts(daily_counts_by_id(tagged, accounts))
    return (daily.orderBy("userType", "shortDate")
            .select("userType", "shortDate", "count", "year", "month", "day"))


def latest_mentions(posts: DataFrame, term: str = DEFAULT_TERM, n: int = DEFAULT_N,
                    by: str = "text", validated: bool = False) -> DataFrame:
    """The first n counted posts mentioning ``term``, newest first.

    ``by="text"`` orders by the date text, the report's long-standing order
    (offsets make it differ from time order); ``by="instant"`` by the true instant;
    ties go to the larger statusID.  Columns: userName, statusID, createdDate,
    statusText (the embed address).
    """
    if by not in ("text", "instant"):
        raise ValueError(f"by must be 'text' or 'instant': {by!r}")
    matched = mentions(posts if validated else counted_posts(posts), term)
    first = F.col("createdDate").desc() if by == "text" else F.col("createdAt").desc()
    top = top_k(matched, [first, F.col("statusID").desc()], n)
    return top.select("userName", "statusID", "createdDate",
                      embed_url(F.col("userName"), F.col("statusID")).alias("statusText"))
