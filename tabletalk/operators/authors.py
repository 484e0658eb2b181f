"""Joining posts to their author accounts, and per-author aggregates.

Posts join accounts by handle (``posts.userName == accounts.screenName``,
case-sensitive) or by id (``posts.userID == accounts.twitterID``).  Repeated
account rows multiply, as an inner join does.

Wherever a report only needs sums and counts, posts are aggregated per join
key *before* the join.  Spark does not push aggregates below joins itself; doing
it here shrinks the large side to one row per author (per day, per tag...)
with map-side partial aggregation, so a hot account that writes a third of all
posts costs one pre-aggregated row instead of a skewed join partition.
Multiplicities still come out right: an account listed m times multiplies both
the summed engagement and the post count by m.  The account side is collapsed
the same way, to one row per join key and category with its multiplicity m,
so an account stored a million times is one row carrying m = 1,000,000 rather
than a million copies of every joined row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletalk.functions.numbers import engagement
from tabletalk.functions.text import or_placeholder


def join_by_handle(posts: DataFrame, accounts: DataFrame, account_cols: list[str]) -> DataFrame:
    """Inner join on handle; ``account_cols`` are taken from the account side."""
    acc = accounts.select(F.col("screenName").alias("_handle"), *account_cols)
    return posts.join(acc, posts["userName"] == acc["_handle"], "inner").drop("_handle")


def join_by_id(posts: DataFrame, accounts: DataFrame, account_cols: list[str]) -> DataFrame:
    """Inner join on numeric id; a renamed account still matches."""
    acc = accounts.select(F.col("twitterID").alias("_aid"), *account_cols)
    return posts.join(acc, posts["userID"] == acc["_aid"], "inner").drop("_aid")


def account_multiplicity(accounts: DataFrame, key: str, cols: list) -> DataFrame:
    """Account rows collapsed to distinct (key, *cols) with their count ``_m``."""
    return accounts.groupBy(key, *cols).agg(F.count(F.lit(1)).alias("_m"))


def handle_totals(posts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per handle (and extra keys): post count, summed and largest engagement."""
    return (posts.groupBy("userName", *(keys or []))
            .agg(F.count(F.lit(1)).alias("_posts"), F.sum(engagement()).alias("_total"),
                 F.max(engagement()).alias("_max")))


def user_engagement(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mean engagement and post count per (userType, screenName, userName).

    ``posts`` are counted posts already cut to the wanted range.  A missing
    display name reads as the placeholder.  Columns: userType, screenName,
    userName, averageLR, tweetCount.
    """
    per_handle = handle_totals(posts)
    acc = account_multiplicity(accounts, "screenName",
                               ["userType", or_placeholder(F.col("userName")).alias("accountName")])
    joined = per_handle.join(acc, per_handle["userName"] == acc["screenName"], "inner")
    return (joined.groupBy("userType", "screenName", F.col("accountName").alias("userName"))
            .agg((F.sum(F.col("_total") * F.col("_m")) / F.sum(F.col("_posts") * F.col("_m"))).alias("averageLR"),
                 F.sum(F.col("_posts") * F.col("_m")).alias("tweetCount")))


def category_engagement_stats(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per userType: joined posts, distinct authors, mean and largest engagement."""
    per_handle = handle_totals(posts)
    acc = account_multiplicity(accounts, "screenName", ["userType"])
    joined = per_handle.join(acc, per_handle["userName"] == acc["screenName"], "inner")
    posts_m = F.col("_posts") * F.col("_m")
    return (joined.groupBy("userType")
            .agg(F.sum(posts_m).alias("posts"), F.countDistinct("screenName").alias("authors"),
                 (F.sum(F.col("_total") * F.col("_m")) / F.sum(posts_m)).alias("averageLR"),
                 F.max("_max").alias("maxLR")))


def category_engagement_daily(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per (userType, day): joined posts, total and mean engagement."""
    per_handle_day = handle_totals(posts, ["createdDay"])
    acc = account_multiplicity(accounts, "screenName", ["userType"])
    joined = per_handle_day.join(acc, per_handle_day["userName"] == acc["screenName"], "inner")
    return (joined.groupBy("userType", "createdDay")
            .agg(F.sum(F.col("_posts") * F.col("_m")).alias("posts"),
                 F.sum(F.col("_total") * F.col("_m")).alias("totalLR"))
            .select("userType", F.date_format("createdDay", "yyyy.MM.dd").alias("shortDate"), "posts",
                    "totalLR", (F.col("totalLR") / F.col("posts")).alias("averageLR")))


def daily_counts_by_id(posts: DataFrame, accounts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Joined rows per (userType, createdDay, *keys), joining authors by id.

    Posts are first counted per (userID, createdDay, *keys) so the join sees one
    row per author and day rather than one per post.
    """
    keys = keys or []
    per_author = posts.groupBy("userID", "createdDay", *keys).agg(F.count(F.lit(1)).alias("_n"))
    acc = account_multiplicity(accounts, "twitterID", ["userType"])
    joined = per_author.join(acc, per_author["userID"] == acc["twitterID"], "inner")
    return joined.groupBy(*keys, "userType", "createdDay").agg(F.sum(F.col("_n") * F.col("_m")).alias("count"))
