"""Queries joining posts to their author accounts, and account data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.functions.dates import parse_day, text_day_bounds
from tabletalk.operators import authors, quality, sketches
from tabletalk.operators.posts import counted_posts, counted_posts_in_range, with_day_parts
from tabletalk.plans import reports
from tabletalk.plans.sql_common import COUNTED_POSTS_CTE, IN_RANGE_CTE
from tabletalk.schemas import DEFAULT_END, DEFAULT_START
from tabletalk.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "posts"), read_table(spark, root, "gamer_accounts")


def posts_with_authors_by_handle(spark: SparkSession, root: str) -> DataFrame:
    """Every stored post paired with every account row of the same handle."""
    posts, accounts = _inputs(spark, root)
    p = posts.select("statusID", "userID", "userName")
    return authors.join_by_handle(p, accounts, ["twitterID", "userType",
                                                F.col("userName").alias("accountName")])


POSTS_WITH_AUTHORS_BY_HANDLE_SQL = """
SELECT p.statusID, p.userID, p.userName, a.twitterID, a.userType, a.userName AS accountName
FROM posts p JOIN gamer_accounts a ON a.screenName = p.userName"""


def posts_with_authors_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Every stored post paired with every account row of the same id."""
    posts, accounts = _inputs(spark, root)
    p = posts.select("statusID", "userID", "userName")
    return authors.join_by_id(p, accounts, ["screenName", "userType"])


POSTS_WITH_AUTHORS_BY_ID_SQL = """
SELECT p.statusID, p.userID, p.userName, a.screenName, a.userType
FROM posts p JOIN gamer_accounts a ON a.twitterID = p.userID"""


def user_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Mean engagement and post count per author in the default range, every category."""
    posts, accounts = _inputs(spark, root)
    return authors.user_engagement(counted_posts_in_range(posts, DEFAULT_START, DEFAULT_END), accounts)


_JOINED_BY_HANDLE = IN_RANGE_CTE + """,
joined AS (
  SELECT a.userType, a.screenName, coalesce(a.userName, 'Not Parseable') AS userName, r.engagement,
         r.createdDay
  FROM in_range r JOIN gamer_accounts a ON a.screenName = r.userName
)"""

USER_ENGAGEMENT_SQL = "WITH " + _JOINED_BY_HANDLE + """
SELECT userType, screenName, userName, avg(engagement) AS averageLR, count(*) AS tweetCount
FROM joined GROUP BY userType, screenName, userName"""


def top_users_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    posts, accounts = _inputs(spark, root)
    return reports.top_users_by_engagement(posts, accounts, DEFAULT_START, DEFAULT_END, 10)


TOP_USERS_BY_ENGAGEMENT_SQL = "WITH " + _JOINED_BY_HANDLE + """,
stats AS (
  SELECT userType, screenName, userName, avg(engagement) AS averageLR, count(*) AS tweetCount
  FROM joined WHERE userType IN ('DESIGNER', 'PUBLISHER', 'REVIEWER', 'CONVENTION', 'COMMUNITY')
  GROUP BY userType, screenName, userName
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userType
                               ORDER BY averageLR DESC, screenName, userName) AS rank_no
  FROM stats
)
SELECT userType, screenName, userName, averageLR, tweetCount FROM ranked WHERE rank_no <= 10
ORDER BY list_position(['DESIGNER', 'PUBLISHER', 'REVIEWER', 'CONVENTION', 'COMMUNITY'], userType),
         rank_no"""


def top_users_per_category_all(spark: SparkSession, root: str) -> DataFrame:
    posts, accounts = _inputs(spark, root)
    return reports.top_users_per_category(posts, accounts, DEFAULT_START, DEFAULT_END, 10)


TOP_USERS_PER_CATEGORY_ALL_SQL = "WITH " + _JOINED_BY_HANDLE + """,
stats AS (
  SELECT userType, screenName, userName, avg(engagement) AS averageLR, count(*) AS tweetCount
  FROM joined GROUP BY userType, screenName, userName
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userType
                               ORDER BY averageLR DESC, screenName, userName) AS rank_no
  FROM stats
)
SELECT userType, CAST(rank_no AS INT) AS rank_no, screenName, userName, averageLR, tweetCount
FROM ranked WHERE rank_no <= 10"""


# The engagement question as SQL text over the views ``tweets`` and ``users``;
# the date bounds are bound parameters and compared with the short date text.  The wider
# bounds on the stored date text reach the scan, which skips row groups out of range.
ENGAGEMENT_STATEMENT = """
WITH per_handle AS (
  SELECT userName, count(*) AS posts,
         sum(CAST(favoriteCount AS BIGINT) + CAST(retweetCount AS BIGINT)) AS total
  FROM tweets
  WHERE shortDate BETWEEN :start AND :end AND createdDate >= :text_start AND createdDate < :text_end
  GROUP BY userName
)
SELECT u.userType, u.screenName, coalesce(u.userName, 'Not Parseable') AS userName,
       sum(p.total) / sum(p.posts) AS averageLR, sum(p.posts) AS tweetCount
FROM per_handle p JOIN users u ON u.screenName = p.userName
GROUP BY u.userType, u.screenName, coalesce(u.userName, 'Not Parseable')
"""


def register_views(posts: DataFrame, accounts: DataFrame) -> None:
    """Expose counted posts as ``tweets`` (with day columns) and accounts as ``users``."""
    with_day_parts(counted_posts(posts)).createOrReplaceTempView("tweets")
    accounts.createOrReplaceTempView("users")


def sql_user_engagement_of(posts: DataFrame, accounts: DataFrame, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    register_views(posts, accounts)
    try:
        low, high = text_day_bounds(parse_day(start), parse_day(end))
    except ValueError:  # bounds are plain text and need not be dates
        low, high = "", "\U0010ffff"
    return posts.sparkSession.sql(ENGAGEMENT_STATEMENT, args={
        "start": start, "end": end, "text_start": low, "text_end": high})


def sql_user_engagement(spark: SparkSession, root: str) -> DataFrame:
    posts, accounts = _inputs(spark, root)
    return sql_user_engagement_of(posts, accounts)


SQL_USER_ENGAGEMENT_SQL = USER_ENGAGEMENT_SQL


def category_engagement_stats(spark: SparkSession, root: str) -> DataFrame:
    posts, accounts = _inputs(spark, root)
    return authors.category_engagement_stats(
        counted_posts_in_range(posts, DEFAULT_START, DEFAULT_END), accounts)


CATEGORY_ENGAGEMENT_STATS_SQL = "WITH " + _JOINED_BY_HANDLE + """
SELECT userType, count(*) AS posts, count(DISTINCT screenName) AS authors,
       avg(engagement) AS averageLR, max(engagement) AS maxLR
FROM joined GROUP BY userType"""


def category_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    posts, accounts = _inputs(spark, root)
    return authors.category_engagement_daily(
        counted_posts_in_range(posts, DEFAULT_START, DEFAULT_END), accounts)


CATEGORY_ENGAGEMENT_DAILY_SQL = "WITH " + _JOINED_BY_HANDLE + """
SELECT userType, strftime(createdDay, '%Y.%m.%d') AS shortDate, count(*) AS posts,
       CAST(sum(engagement) AS BIGINT) AS totalLR, sum(engagement) / count(*) AS averageLR
FROM joined GROUP BY userType, createdDay"""


def daily_category_counts(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                          tz: str = "UTC") -> DataFrame:
    """Posts per category and day in ``tz`` of a date range, authors joined by id."""
    posts, accounts = _inputs(spark, root)
    counted = counted_posts_in_range(posts, start, end, tz)
    daily = with_day_parts(authors.daily_counts_by_id(counted, accounts))
    return daily.select("userType", "shortDate", "count", "year", "month", "day")


DAILY_CATEGORY_COUNTS_SQL = "WITH " + IN_RANGE_CTE + """
SELECT a.userType, strftime(r.createdDay, '%Y.%m.%d') AS shortDate, count(*) AS count,
       CAST(year(r.createdDay) AS INT) AS year, CAST(month(r.createdDay) AS INT) AS month,
       CAST(day(r.createdDay) AS INT) AS day
FROM in_range r JOIN gamer_accounts a ON a.twitterID = r.userID
GROUP BY a.userType, r.createdDay"""


def unmatched_post_authors(spark: SparkSession, root: str) -> DataFrame:
    posts, accounts = _inputs(spark, root)
    return quality.unmatched_post_authors(posts, accounts)


UNMATCHED_POST_AUTHORS_SQL = """
SELECT statusID, userID, userName,
       userID IN (SELECT twitterID FROM gamer_accounts) AS id_found,
       userName IN (SELECT screenName FROM gamer_accounts) AS handle_found
FROM posts
WHERE NOT (userID IN (SELECT twitterID FROM gamer_accounts)
           AND userName IN (SELECT screenName FROM gamer_accounts))"""


def handle_id_mismatches(spark: SparkSession, root: str) -> DataFrame:
    posts, accounts = _inputs(spark, root)
    return quality.handle_id_mismatches(posts, accounts)


HANDLE_ID_MISMATCHES_SQL = """
WITH pairs AS (SELECT userID, userName, count(*) AS posts FROM posts GROUP BY userID, userName),
handles AS (SELECT twitterID, list_sort(list(DISTINCT screenName)) AS screenNames
            FROM gamer_accounts GROUP BY twitterID)
SELECT p.userID, p.userName, h.screenNames,
       len(list_filter(h.screenNames, lambda s: lower(s) = lower(p.userName))) > 0 AS case_only, p.posts
FROM pairs p JOIN handles h ON h.twitterID = p.userID
WHERE NOT list_contains(h.screenNames, p.userName)"""


def duplicate_posts(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_posts(read_table(spark, root, "posts"))


DUPLICATE_POSTS_SQL = """
SELECT statusID, CAST(sum(c) AS BIGINT) AS copies, count(*) AS variants,
       max(retweetCount) AS max_retweetCount, max(favoriteCount) AS max_favoriteCount
FROM (SELECT statusID, userID, userName, retweetCount, favoriteCount, filteredText, geoLat, geoLon,
             createdDate, hashTags, count(*) AS c
      FROM posts GROUP BY ALL)
GROUP BY statusID HAVING sum(c) > 1"""


def duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_accounts(read_table(spark, root, "gamer_accounts"))


DUPLICATE_ACCOUNTS_SQL = """
SELECT twitterID, CAST(sum(c) AS BIGINT) AS copies, count(*) AS variants,
       count(DISTINCT screenName) AS handles
FROM (SELECT twitterID, userName, screenName, followersCount, friendsCount, statusesCount,
             userType, location, count(*) AS c
      FROM gamer_accounts GROUP BY ALL)
GROUP BY twitterID HAVING sum(c) > 1"""


def approx_engagement_quantiles(spark: SparkSession, root: str) -> DataFrame:
    posts, accounts = _inputs(spark, root)
    return sketches.engagement_quantiles(counted_posts(posts), accounts)




APPROX_ENGAGEMENT_QUANTILES_SQL = "WITH " + COUNTED_POSTS_CTE + """,
j AS (SELECT a.userType, c.engagement AS v FROM counted c JOIN gamer_accounts a ON a.screenName = c.userName),
r AS (SELECT userType, v, row_number() OVER (PARTITION BY userType ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY userType) AS n FROM j)
SELECT userType, max(n) AS posts,
       max(CASE WHEN rn = ceil(CAST(0.5 AS DECIMAL(4, 2)) * n) THEN v END) AS p50,
       max(CASE WHEN rn = ceil(CAST(0.9 AS DECIMAL(4, 2)) * n) THEN v END) AS p90,
       max(CASE WHEN rn = ceil(CAST(0.99 AS DECIMAL(4, 2)) * n) THEN v END) AS p99
FROM r GROUP BY userType"""
