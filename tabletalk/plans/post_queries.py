"""Queries over posts alone: dates, engagement, links, mentions, activity.

Every function takes ``(spark, root)``, reads the stored tables below
``root`` and applies the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.functions.dates import created_at, day_parts, local_day
from tabletalk.functions.numbers import engagement
from tabletalk.functions.text import embed_url
from tabletalk.operators.posts import (counted_posts, counted_posts_in_range, mentions as mention_filter,
                                       with_day_parts)
from tabletalk.operators.ranking import top_k
from tabletalk.plans import reports
from tabletalk.plans.sql_common import COUNTED_POSTS_CTE, IN_RANGE_CTE
from tabletalk.schemas import DEFAULT_END, DEFAULT_N, DEFAULT_START, DEFAULT_TERM
from tabletalk.sources.replies import build_status_texts as decode_status_texts
from tabletalk.sources.tables import read_table

# Term used by the mention listing, which has no default of its own.
MENTIONS_TERM = "Orbit Farmers"


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def post_dates_of(posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every stored post with its strict instant and day parts in ``tz`` (null when unreadable)."""
    ts = created_at(F.col("createdDate"))
    out = posts.select("statusID", "createdDate", ts.alias("createdAt"))
    out = out.withColumn("createdDay", local_day(F.col("createdAt"), tz))
    return out.withColumns(day_parts(F.col("createdDay")))


def post_dates(spark: SparkSession, root: str) -> DataFrame:
    return post_dates_of(_posts(spark, root))


POST_DATES_SQL = r"""
WITH d AS (
  SELECT statusID, createdDate,
         CASE WHEN length(createdDate) = 25 AND regexp_full_match(createdDate,
              '[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN timezone('UTC', try_strptime(createdDate, '%Y.%m.%d %H:%M:%S %z')) END AS createdAt
  FROM posts
)
SELECT statusID, createdDate, createdAt, CAST(createdAt AS DATE) AS createdDay,
       strftime(createdAt, '%Y.%m.%d') AS shortDate, CAST(year(createdAt) AS INT) AS year,
       CAST(month(createdAt) AS INT) AS month, CAST(day(createdAt) AS INT) AS day
FROM d"""


def post_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Likes plus shares of every stored post, in 64 bits."""
    return _posts(spark, root).select("statusID", "userName", engagement().alias("engagement"))


POST_ENGAGEMENT_SQL = """
SELECT statusID, userName, CAST(favoriteCount AS BIGINT) + CAST(retweetCount AS BIGINT) AS engagement
FROM posts"""


def embed_urls(spark: SparkSession, root: str) -> DataFrame:
    """The embed address of every stored post."""
    return _posts(spark, root).select("statusID", embed_url(F.col("userName"), F.col("statusID")).alias("statusText"))


EMBED_URLS_SQL = """
SELECT statusID, 'https://publish.twitter.com/oembed?url=https://twitter.com/' || userName
       || '/status/' || CAST(statusID AS VARCHAR) AS statusText
FROM posts"""


def posts_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Counted posts whose UTC day lies in the default range."""
    return counted_posts_in_range(_posts(spark, root), DEFAULT_START, DEFAULT_END).select(
        "statusID", "userName", "createdDay")


POSTS_IN_RANGE_SQL = "WITH " + IN_RANGE_CTE + """
SELECT statusID, userName, createdDay FROM in_range"""


def mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every counted post whose text mentions the term (no date range)."""
    matched = mention_filter(counted_posts(_posts(spark, root)), MENTIONS_TERM)
    return matched.select("statusID", "userName", "createdDate")


MENTIONS_SQL = "WITH " + COUNTED_POSTS_CTE + """
SELECT statusID, userName, createdDate FROM counted
WHERE lower(filteredText) LIKE '%' || lower('Orbit Farmers') || '%'"""


def latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """The latest counted posts by date text, ties to the larger id."""
    top = top_k(counted_posts(_posts(spark, root)),
                [F.col("createdDate").desc(), F.col("statusID").desc()], DEFAULT_N)
    return top.select("userName", "statusID", "createdDate")


LATEST_POSTS_SQL = "WITH " + COUNTED_POSTS_CTE + """
SELECT userName, statusID, createdDate FROM counted
ORDER BY createdDate DESC, statusID DESC LIMIT 20"""


def latest_mentions(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_mentions(_posts(spark, root), DEFAULT_TERM, DEFAULT_N)


def _latest_mentions_sql(order: str) -> str:
    return "WITH " + COUNTED_POSTS_CTE + f"""
SELECT userName, statusID, createdDate,
       'https://publish.twitter.com/oembed?url=https://twitter.com/' || userName || '/status/'
       || CAST(statusID AS VARCHAR) AS statusText
FROM counted
WHERE lower(filteredText) LIKE '%' || lower('Terraforming Mars') || '%'
ORDER BY {order} DESC, statusID DESC LIMIT 20"""


LATEST_MENTIONS_SQL = _latest_mentions_sql("createdDate")


def latest_mentions_by_instant(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_mentions(_posts(spark, root), DEFAULT_TERM, DEFAULT_N, by="instant")


LATEST_MENTIONS_BY_INSTANT_SQL = _latest_mentions_sql("createdAt")


def top_posts_by_engagement_of(posts: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                               n: int = DEFAULT_N) -> DataFrame:
    ranked = counted_posts_in_range(posts, start, end).withColumn("engagement", engagement())
    top = top_k(ranked, [F.col("engagement").desc(), F.col("statusID").desc()], n)
    return top.select("statusID", "userName", "engagement", "createdDate")


def top_posts_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    return top_posts_by_engagement_of(_posts(spark, root))


TOP_POSTS_BY_ENGAGEMENT_SQL = "WITH " + IN_RANGE_CTE + """
SELECT statusID, userName, engagement, createdDate FROM in_range
ORDER BY engagement DESC, statusID DESC LIMIT 20"""


def term_daily_mentions_of(posts: DataFrame, term: str = DEFAULT_TERM, tz: str = "UTC") -> DataFrame:
    matched = mention_filter(counted_posts(posts, tz), term)
    daily = matched.groupBy("createdDay").agg(F.count(F.lit(1)).alias("count"))
    return with_day_parts(daily).select("shortDate", "count")


def term_daily_mentions(spark: SparkSession, root: str) -> DataFrame:
    return term_daily_mentions_of(_posts(spark, root))


TERM_DAILY_MENTIONS_SQL = "WITH " + COUNTED_POSTS_CTE + """
SELECT strftime(createdDay, '%Y.%m.%d') AS shortDate, count(*) AS count FROM counted
WHERE lower(filteredText) LIKE '%' || lower('Terraforming Mars') || '%'
GROUP BY createdDay"""


def author_activity_of(posts: DataFrame) -> DataFrame:
    """Per author id: posts, active days, first/last day, engagement, distinct tags.

    Every post becomes one row with its day and engagement and one row per distinct tag.
    These are first aggregated per (author, day, tag), which keeps a very busy author from
    landing in one task whole, and posts are scanned once.
    """
    day, tag = F.col("createdDay"), F.lit(None).cast("string")
    facts = F.concat(
        F.array(F.struct(day.alias("day"), tag.alias("tag"), engagement().alias("lr"))),
        F.transform(F.array_distinct("hashTags"), lambda t: F.struct(
            F.lit(None).cast("date").alias("day"), t.alias("tag"), F.lit(0).cast("long").alias("lr"))))
    cells = (counted_posts(posts).select("userID", F.explode(facts).alias("f"))
             .groupBy("userID", "f.day", "f.tag").agg(F.count("f.day").alias("n"), F.sum("f.lr").alias("lr")))
    return cells.groupBy("userID").agg(
        F.sum("n").alias("posts"), F.count("day").alias("active_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.sum("lr").alias("totalLR"), F.count("tag").alias("distinct_tags"))


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    return author_activity_of(_posts(spark, root))


AUTHOR_ACTIVITY_SQL = "WITH " + COUNTED_POSTS_CTE + """,
tags AS (SELECT userID, count(DISTINCT t) AS distinct_tags
         FROM (SELECT userID, unnest(hashTags) AS t FROM counted) GROUP BY userID)
SELECT c.userID, count(*) AS posts, count(DISTINCT createdDay) AS active_days,
       min(createdDay) AS first_day, max(createdDay) AS last_day,
       CAST(sum(engagement) AS BIGINT) AS totalLR,
       CAST(coalesce(any_value(tags.distinct_tags), 0) AS BIGINT) AS distinct_tags
FROM counted c LEFT JOIN tags ON c.userID = tags.userID
GROUP BY c.userID"""


def hydrated_mentions_of(posts: DataFrame, lookup_replies: DataFrame, term: str = DEFAULT_TERM,
                         n: int = DEFAULT_N) -> DataFrame:
    """Latest mentions with the full text from stored lookups where one exists."""
    latest = reports.latest_mentions(posts, term, n)
    texts = decode_status_texts(lookup_replies)
    joined = latest.join(texts.withColumnRenamed("statusText", "_full"), "statusID", "left")
    return (joined.orderBy(F.col("createdDate").desc(), F.col("statusID").desc())
            .select("userName", "statusID", "createdDate",
                    F.coalesce("_full", "statusText").alias("statusText")))


def hydrated_mentions(spark: SparkSession, root: str) -> DataFrame:
    return hydrated_mentions_of(_posts(spark, root), read_table(spark, root, "lookup_replies"))


HYDRATED_MENTIONS_SQL = "WITH " + COUNTED_POSTS_CTE + """,
lr AS (
  SELECT body, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_arr
  FROM lookup_replies
),
status_texts AS (
  SELECT CAST(json_extract_string(body, '$[0].id') AS BIGINT) AS statusID,
         min(json_extract_string(body, '$[0].text')) AS statusText
  FROM lr
  WHERE is_arr AND json_type(body, '$[0]') = 'OBJECT' AND json_type(body, '$[0].id') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract_string(body, '$[0].id') AS BIGINT) IS NOT NULL
    AND json_type(body, '$[0].text') = 'VARCHAR'
  GROUP BY 1
),
latest AS (
  SELECT userName, statusID, createdDate FROM counted
  WHERE lower(filteredText) LIKE '%' || lower('Terraforming Mars') || '%'
  ORDER BY createdDate DESC, statusID DESC LIMIT 20
)
SELECT l.userName, l.statusID, l.createdDate,
       coalesce(s.statusText, 'https://publish.twitter.com/oembed?url=https://twitter.com/' || l.userName
                || '/status/' || CAST(l.statusID AS VARCHAR)) AS statusText
FROM latest l LEFT JOIN status_texts s ON s.statusID = l.statusID
ORDER BY l.createdDate DESC, l.statusID DESC"""
