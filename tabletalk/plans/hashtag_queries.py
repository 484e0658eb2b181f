"""Hashtag queries: occurrences, counts, rankings, summaries, daily series, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.operators import hashtags as tags_op
from tabletalk.operators import effects, sketches, trends
from tabletalk.operators.authors import account_multiplicity
from tabletalk.operators.posts import counted_posts, counted_posts_in_range, has_hashtag, with_day_parts
from tabletalk.plans import reports
from tabletalk.plans.sql_common import COUNTED_POSTS_CTE, IN_RANGE_CTE
from tabletalk.schemas import DEFAULT_END, DEFAULT_START, DEFAULT_TAG
from tabletalk.session import stored
from tabletalk.sources.tables import read_table

# Tag used by the plain tag filter, which has no default of its own.
FILTER_TAG = "MeepleFest2016"
# Share of all tag occurrences that makes a tag heavy.
HEAVY_SHARE = 0.001


def _in_range(spark: SparkSession, root: str) -> DataFrame:
    return counted_posts_in_range(read_table(spark, root, "posts"), DEFAULT_START, DEFAULT_END)


def explode_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return tags_op.explode_hashtags(_in_range(spark, root), ["statusID"]).select(
        "statusID", F.col("tag_index").cast("int"), "hashTag")


EXPLODE_HASHTAGS_SQL = "WITH " + IN_RANGE_CTE + """
SELECT statusID, CAST(i - 1 AS INT) AS tag_index, hashTags[i] AS hashTag
FROM (SELECT statusID, hashTags, unnest(range(1, len(hashTags) + 1)) AS i FROM in_range)"""

_TAG_COUNTS = IN_RANGE_CTE + """,
tag_counts AS (
  SELECT t AS hashTag, count(*) AS count
  FROM (SELECT unnest(hashTags) AS t FROM in_range) GROUP BY t
)"""


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return tags_op.hashtag_counts(_in_range(spark, root))


HASHTAG_COUNTS_SQL = "WITH " + _TAG_COUNTS + " SELECT hashTag, count FROM tag_counts"


def hashtag_totals(spark: SparkSession, root: str) -> DataFrame:
    return tags_op.hashtag_totals(tags_op.hashtag_counts(_in_range(spark, root)))


HASHTAG_TOTALS_SQL = "WITH " + _TAG_COUNTS + """
SELECT count(*) AS distinctTags, CAST(coalesce(sum(count), 0) AS BIGINT) AS totalUses FROM tag_counts"""


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    top = tags_op.top_hashtags(tags_op.hashtag_counts(_in_range(spark, root)), 10)
    return top.select(F.col("rank_no").cast("int"), "hashTag", "count").orderBy("rank_no")


_TOP_TAGS = _TAG_COUNTS + """,
top AS (
  SELECT *, row_number() OVER (ORDER BY count DESC, lower(hashTag), hashTag) AS rank_no
  FROM tag_counts QUALIFY rank_no <= 10
)"""

TOP_HASHTAGS_SQL = "WITH " + _TOP_TAGS + """
SELECT CAST(rank_no AS INT) AS rank_no, hashTag, count FROM top ORDER BY rank_no"""


def hashtag_remainder(spark: SparkSession, root: str) -> DataFrame:
    return tags_op.hashtag_remainder(tags_op.hashtag_counts(_in_range(spark, root)), 10)


HASHTAG_REMAINDER_SQL = "WITH " + _TOP_TAGS + """
SELECT CAST(coalesce((SELECT sum(count) FROM tag_counts), 0)
            - coalesce((SELECT sum(count) FROM top), 0) AS BIGINT) AS remainder"""


def hashtag_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.hashtag_summary(read_table(spark, root, "posts"), DEFAULT_START, DEFAULT_END, 10)


HASHTAG_SUMMARY_SQL = "WITH " + _TOP_TAGS + """
SELECT hashTag, count FROM (
  SELECT 0 AS section, 0 AS rank_no, 'All HashTags' AS hashTag, (SELECT count(*) FROM tag_counts) AS count
  UNION ALL SELECT 1, rank_no, hashTag, count FROM top
  UNION ALL SELECT 2, 0, 'Other HashTags',
         CAST(coalesce((SELECT sum(count) FROM tag_counts), 0)
              - coalesce((SELECT sum(count) FROM top), 0) AS BIGINT)
) ORDER BY section, rank_no"""


def posts_with_hashtag(spark: SparkSession, root: str) -> DataFrame:
    return _in_range(spark, root).filter(has_hashtag(FILTER_TAG)).select("statusID", "userID", "createdDay")


POSTS_WITH_HASHTAG_SQL = "WITH " + IN_RANGE_CTE + """
SELECT statusID, userID, createdDay FROM in_range
WHERE len(list_filter(hashTags, lambda t: lower(t) = lower('MeepleFest2016'))) > 0"""


def hashtag_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.hashtag_daily_counts(read_table(spark, root, "posts"),
                                        read_table(spark, root, "gamer_accounts"),
                                        DEFAULT_TAG, DEFAULT_START, DEFAULT_END)


HASHTAG_DAILY_COUNTS_SQL = "WITH " + IN_RANGE_CTE + """
SELECT a.userType, strftime(r.createdDay, '%Y.%m.%d') AS shortDate, count(*) AS count,
       CAST(year(r.createdDay) AS INT) AS year, CAST(month(r.createdDay) AS INT) AS month,
       CAST(day(r.createdDay) AS INT) AS day
FROM in_range r JOIN gamer_accounts a ON a.twitterID = r.userID
WHERE len(list_filter(r.hashTags, lambda t: lower(t) = lower('GenCon2016'))) > 0
GROUP BY a.userType, r.createdDay
ORDER BY a.userType, shortDate"""


def daily_counts_all_hashtags(spark: SparkSession, root: str) -> DataFrame:
    daily = tags_op.daily_tag_counts_by_id(_in_range(spark, root), read_table(spark, root, "gamer_accounts"))
    return with_day_parts(daily).select("hashTag", "userType", "shortDate", "count")


DAILY_COUNTS_ALL_HASHTAGS_SQL = "WITH " + IN_RANGE_CTE + """
SELECT t.hashTag, a.userType, strftime(t.createdDay, '%Y.%m.%d') AS shortDate, count(*) AS count
FROM (SELECT userID, createdDay, unnest(list_distinct(list_transform(hashTags, lambda x: lower(x)))) AS hashTag
      FROM in_range) t
JOIN gamer_accounts a ON a.twitterID = t.userID
GROUP BY t.hashTag, a.userType, t.createdDay"""


def hashtag_summary_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The summary report within each author category (authors joined by id).

    Tag occurrences are counted per (author, tag) and account rows per (id,
    category) before the join, then summed per (category, tag).  A post without tags
    counts under a null tag, so that categories whose joined posts carry no tags still
    get both summary rows.  The sums are stored, so posts are scanned once.
    """
    posts = _in_range(spark, root)
    accounts = read_table(spark, root, "gamer_accounts")
    per_author = (posts.select("userID", F.explode_outer("hashTags").alias("hashTag"))
                  .groupBy("userID", "hashTag").agg(F.count(F.lit(1)).alias("count")))
    acc = account_multiplicity(accounts, "twitterID", ["userType"])
    joined = per_author.join(acc, per_author["userID"] == acc["twitterID"], "inner")
    sums = stored(joined.groupBy("userType", "hashTag").agg(
        F.sum(F.col("count") * F.col("_m")).alias("count")), "category-tags")
    rows = tags_op.hashtag_summary_rows(sums.filter("hashTag IS NOT NULL"), 10, ["userType"],
                                        sums.select("userType"))
    return rows.select("userType", F.col("section").cast("int"), F.col("rank_no").cast("int"),
                       "hashTag", F.col("count").cast("long"))


HASHTAG_SUMMARY_PER_CATEGORY_SQL = "WITH " + IN_RANGE_CTE + """,
joined AS (SELECT a.userType, r.hashTags FROM in_range r JOIN gamer_accounts a ON a.twitterID = r.userID),
cats AS (SELECT DISTINCT userType FROM joined),
tc AS (SELECT userType, t AS hashTag, count(*) AS count
       FROM (SELECT userType, unnest(hashTags) AS t FROM joined) GROUP BY userType, t),
top AS (SELECT *, row_number() OVER (PARTITION BY userType ORDER BY count DESC, lower(hashTag), hashTag)
                  AS rank_no FROM tc QUALIFY rank_no <= 10),
tot AS (SELECT c.userType,
               (SELECT count(*) FROM tc WHERE tc.userType = c.userType) AS distinct_tags,
               coalesce((SELECT sum(count) FROM tc WHERE tc.userType = c.userType), 0) AS total,
               coalesce((SELECT sum(count) FROM top WHERE top.userType = c.userType), 0) AS top_total
        FROM cats c)
SELECT userType, 0 AS section, 0 AS rank_no, 'All HashTags' AS hashTag, CAST(distinct_tags AS BIGINT) AS count
FROM tot
UNION ALL SELECT userType, 1, CAST(rank_no AS INT), hashTag, count FROM top
UNION ALL SELECT userType, 2, 0, 'Other HashTags', CAST(total - top_total AS BIGINT) FROM tot"""


def top_hashtags_per_month(spark: SparkSession, root: str) -> DataFrame:
    posts = counted_posts(read_table(spark, root, "posts")).withColumn("month", tags_op.month_of())
    counts = tags_op.hashtag_counts(posts, ["month"])
    top = tags_op.top_hashtags(counts, 10, ["month"])
    return top.select("month", F.col("rank_no").cast("int"), "hashTag", "count")


TOP_HASHTAGS_PER_MONTH_SQL = "WITH " + COUNTED_POSTS_CTE + """,
tc AS (SELECT month, t AS hashTag, count(*) AS count
       FROM (SELECT strftime(createdDay, '%Y.%m') AS month, unnest(hashTags) AS t FROM counted)
       GROUP BY month, t)
SELECT month, CAST(rank_no AS INT) AS rank_no, hashTag, count FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY count DESC, lower(hashTag), hashTag) AS rank_no
  FROM tc) WHERE rank_no <= 10"""


def hashtag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return tags_op.hashtag_cooccurrence(_in_range(spark, root), 1)


HASHTAG_COOCCURRENCE_SQL = "WITH " + IN_RANGE_CTE + """,
s AS (SELECT row_number() OVER () AS rid, list_distinct(list_transform(hashTags, lambda x: lower(x))) AS tags
      FROM in_range),
e AS (SELECT rid, unnest(tags) AS tag FROM s)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM e a JOIN e b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY a.tag, b.tag"""


def hashtag_first_use(spark: SparkSession, root: str) -> DataFrame:
    return tags_op.hashtag_first_use(counted_posts(read_table(spark, root, "posts")))


HASHTAG_FIRST_USE_SQL = "WITH " + COUNTED_POSTS_CTE + """,
t AS (SELECT unnest(list_distinct(list_transform(hashTags, lambda x: lower(x)))) AS hashTag,
             createdAt, statusID, userName FROM counted)
SELECT hashTag, min(createdAt) AS first_at,
       arg_min(statusID, (createdAt, statusID)) AS first_statusID,
       arg_min(userName, (createdAt, statusID)) AS first_userName, count(*) AS posts
FROM t GROUP BY hashTag"""


def approx_distinct_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_tags_per_month(counted_posts(read_table(spark, root, "posts")))


def approx_distinct_authors_per_tag(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_authors_per_tag(counted_posts(read_table(spark, root, "posts")))


APPROX_DISTINCT_AUTHORS_PER_TAG_SQL = "WITH " + COUNTED_POSTS_CTE + """
SELECT hashTag, CAST(count(DISTINCT userID) AS DOUBLE) AS authors
FROM (SELECT userID, unnest(list_distinct(list_transform(hashTags, lambda x: lower(x)))) AS hashTag FROM counted)
GROUP BY hashTag"""


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    counts = tags_op.hashtag_counts(counted_posts(read_table(spark, root, "posts")))
    return sketches.heavy_hashtags(counts, HEAVY_SHARE)


APPROX_TOP_HASHTAGS_SQL = "WITH " + COUNTED_POSTS_CTE + """,
tc AS (SELECT t AS hashTag, count(*) AS c FROM (SELECT unnest(hashTags) AS t FROM counted) GROUP BY t)
SELECT hashTag, c AS estimate FROM tc WHERE c >= 0.001 * (SELECT sum(c) FROM tc)"""


def hashtag_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Posts per lower-cased tag and week (weeks start on Monday), with the change
    from the previous calendar week, over all counted posts."""
    return tags_op.weekly_tag_trend(counted_posts(read_table(spark, root, "posts"))).select(
        "hashTag", "week", "posts", "prev_posts", "change")


HASHTAG_WEEKLY_TREND_SQL = "WITH " + COUNTED_POSTS_CTE + """,
w AS (
  SELECT hashTag, CAST(date_trunc('week', createdDay) AS DATE) AS week, count(*) AS posts
  FROM (SELECT createdDay, unnest(list_distinct(list_transform(hashTags, lambda x: lower(x)))) AS hashTag
        FROM counted)
  GROUP BY ALL
)
SELECT a.hashTag, a.week, a.posts, coalesce(b.posts, 0) AS prev_posts, a.posts - coalesce(b.posts, 0) AS change
FROM w a LEFT JOIN w b ON b.hashTag = a.hashTag AND b.week = a.week - INTERVAL 7 DAYS"""


def hashtag_bursts(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each hashtag was used far more than usual."""
    return trends.hashtag_bursts(counted_posts(read_table(spark, root, "posts")).select("createdDay", "hashTags"))


def hashtag_communities(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags grouped into topics by how often they are used together."""
    return trends.hashtag_communities(counted_posts(read_table(spark, root, "posts")).select("hashTags"))


def hashtag_effect(spark: SparkSession, root: str) -> DataFrame:
    """How many times the likes and shares each hashtag goes with, whoever uses it."""
    return effects.hashtag_effect(counted_posts(read_table(spark, root, "posts")))
