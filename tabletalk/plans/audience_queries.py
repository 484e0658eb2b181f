"""Who is heard, who stays, and when posts reach people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.functions.numbers import engagement
from tabletalk.operators.history import join_as_of, valid_periods
from tabletalk.operators.influence import influence, mention_accounts, mention_links
from tabletalk.operators.posts import counted_posts
from tabletalk.operators.trends import gaps_between
from tabletalk.plans.sql_common import COUNTED_POSTS_CTE, INGESTED_POSTS_CTE
from tabletalk.sources.feeds import parse_post_lines
from tabletalk.sources.tables import read_table


def mention_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every account's standing in the network of who mentions whom."""
    posts = counted_posts(read_table(spark, root, "posts")).select("userName", "filteredText")
    return influence(mention_accounts(posts), mention_links(posts))


def retention(posts: DataFrame) -> DataFrame:
    """Authors per month of their first post and months since then, in months they posted in.

    ``posts`` are counted posts.  They are reduced to one row per author and month first.
    """
    month = F.year("createdDay") * 12 + F.month("createdDay") - 1
    active = posts.select("userID", month.alias("month")).distinct()
    first = active.groupBy("userID").agg(F.min("month").alias("first"))
    name = F.format_string("%04d.%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return (active.join(first, "userID").groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
            .agg(F.count(F.lit(1)).alias("authors")).select(name.alias("cohort"), "months_later", "authors"))


def author_retention(spark: SparkSession, root: str) -> DataFrame:
    return retention(counted_posts(read_table(spark, root, "posts")))


AUTHOR_RETENTION_SQL = "WITH " + COUNTED_POSTS_CTE + """,
active AS (SELECT DISTINCT userID, date_trunc('month', createdDay) AS month FROM counted),
first AS (SELECT userID, min(month) AS cohort FROM active GROUP BY userID)
SELECT strftime(cohort, '%Y.%m') AS cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_later,
       count(*) AS authors
FROM active JOIN first USING (userID) GROUP BY ALL"""


def engagement_by_hour(posts: DataFrame) -> DataFrame:
    """Posts and mean engagement per weekday (1 is Monday) and hour as written in the post's date."""
    written = F.to_date(F.left("createdDate", F.lit(10)), "yyyy.MM.dd")
    return posts.groupBy((F.weekday(written) + 1).alias("weekday"), F.substring("createdDate", 12, 2).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg(engagement()).alias("averageLR"))


def engagement_by_local_hour(spark: SparkSession, root: str) -> DataFrame:
    """At which weekday and hour of the poster's own day posts earn most."""
    return engagement_by_hour(counted_posts(read_table(spark, root, "posts")))


ENGAGEMENT_BY_LOCAL_HOUR_SQL = "WITH " + COUNTED_POSTS_CTE + """
SELECT CAST(isodow(strptime(createdDate[:19], '%Y.%m.%d %H:%M:%S')) AS INT) AS weekday,
       CAST(createdDate[12:13] AS INT) AS hour, count(*) AS posts, avg(engagement) AS averageLR
FROM counted GROUP BY ALL"""


def engagement_rates(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Per author: posts, those with known followers, and the mean of likes and shares per follower.

    ``posts`` are counted posts.  ``history`` has the versions of each account: ``userID``,
    ``valid_from``, ``followers``, and ``file_name`` and ``line_no``, of which the greatest
    counts among versions from the same instant.  Each post takes the followers that its
    author had when it was written; without any, or before the first version, it is not rated.
    """
    versions = valid_periods(history, "userID", ["file_name", "line_no"])
    slim = posts.select("userID", "createdAt", engagement().alias("engagement"))
    rated = F.when(F.col("followers") > 0, F.col("engagement") / F.col("followers"))
    return join_as_of(slim, "createdAt", versions, "userID", ["followers"]).groupBy("userID").agg(
        F.count(F.lit(1)).alias("posts"), F.count(rated).alias("rated"), F.avg(rated).alias("rate"))


def collection_gaps(spark: SparkSession, root: str, min_minutes: int = 30) -> DataFrame:
    """Stretches of time from which neither the archive nor the feed has a post."""
    stored_posts = counted_posts(read_table(spark, root, "posts")).select(F.col("createdAt").alias("at"))
    fed = parse_post_lines(read_table(spark, root, "status_lines")).filter("reason IS NULL")
    return gaps_between(stored_posts.union(fed.select("createdAt")), min_minutes)


COLLECTION_GAPS_SQL = "WITH " + COUNTED_POSTS_CTE + ", " + INGESTED_POSTS_CTE + """,
instants AS (SELECT createdAt FROM counted UNION SELECT createdAt FROM ingested),
pairs AS (SELECT lag(createdAt) OVER (ORDER BY createdAt) AS gap_start, createdAt AS gap_end FROM instants)
SELECT gap_start, gap_end, CAST(floor(epoch(gap_end - gap_start) / 60) AS BIGINT) AS minutes
FROM pairs WHERE gap_end > gap_start + INTERVAL 30 MINUTES"""
