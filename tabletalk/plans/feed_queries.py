"""Feed ingestion, quarantine, exports, round trips and the batch report job.

Raw feeds arrive as JSON lines (``status_lines`` for posts, ``profile_lines``
for accounts).  Ingestion parses each line once, writes the valid rows as a
table and the rejected lines, with their reason, to a quarantine table.  The
batch job ingests both feeds and writes the five reports, each into a folder
keyed by its parameters.

Functions taking ``(spark, root)`` write below a fresh folder inside the
shared checkpoint folder (``spark.checkpoint.dir``) and read their result back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.operators.posts import counted_posts, date_range
from tabletalk.plans import reports
from tabletalk.plans import hashtag_queries
from tabletalk.plans.sinks import read_json_lines, report_path, term_slug, write_json_lines
from tabletalk.plans.sql_common import (ACCOUNT_LINES_CTE, COUNTED_POSTS_CTE, INGESTED_POSTS_CTE,
                                       POST_LINES_CTE)
from tabletalk.schemas import (ACCOUNT_FIELDS, ACCOUNT_SCHEMA, DEFAULT_CANDIDATES, DEFAULT_END, DEFAULT_N, DEFAULT_START,
                               DEFAULT_TAG, DEFAULT_TERM, INGESTED_ACCOUNT_SCHEMA, POST_DERIVED_SCHEMA,
                               POST_FIELDS, REJECT_SCHEMA)
from tabletalk.session import new_run_folder
from tabletalk.sources.feeds import (parse_account_lines, parse_post_lines, read_feed_text, rejected_account_lines,
                                     rejected_post_lines, valid_accounts, valid_posts)
from tabletalk.sources.replies import build_status_texts as decode_status_texts
from tabletalk.sources.tables import read_table

REPORT_SCHEMAS = {
    "query1": "location string, count bigint, geoLat double, geoLon double",
    "query2": "userType string, screenName string, userName string, averageLR double, tweetCount bigint",
    "query3": "hashTag string, count bigint",
    "query4": "userType string, shortDate string, count bigint, year int, month int, day int",
    "query5": "userName string, statusID bigint, createdDate string, statusText string",
}


# ---------------------------------------------------------------------------
# ingestion


def _stored(parsed: DataFrame, purpose: str) -> DataFrame:
    """Parsed lines written once to shared storage, so that later reads survive lost executors."""
    spark = parsed.sparkSession
    path = new_run_folder(spark, purpose)
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def ingest_post_feed(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Parse post lines once; write valid posts partitioned by ``createdDay`` and
    rejected lines to the quarantine, each folder replaced.

    """
    parsed = _stored(parse_post_lines(lines), "parsed-posts")
    # Rebalancing on the partition column lets adaptive execution cut each day
    # into right-sized files (splitting a busy day, merging quiet ones) instead
    # of every task writing a small file into every day it happens to touch.
    (valid_posts(parsed).hint("rebalance", "createdDay")
     .write.mode("overwrite").partitionBy("createdDay").parquet(table_path))
    rejected_post_lines(parsed).hint("rebalance").write.mode("overwrite").parquet(quarantine_path)


def ingest_account_feed(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Parse account lines once; write valid accounts and the quarantine."""
    parsed = _stored(parse_account_lines(lines), "parsed-accounts")
    valid_accounts(parsed).hint("rebalance").write.mode("overwrite").parquet(table_path)
    rejected_account_lines(parsed).hint("rebalance").write.mode("overwrite").parquet(quarantine_path)


def read_ingested_posts(spark: SparkSession, path: str) -> DataFrame:
    cols = [f.name for f in POST_DERIVED_SCHEMA.fields]
    return spark.read.schema(POST_DERIVED_SCHEMA).parquet(path).select(*cols)


def read_ingested_accounts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INGESTED_ACCOUNT_SCHEMA).parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, root: str, name: str, spread: int | None = None) -> DataFrame:
    """A stored feed table.  ``spread`` deals the raw lines out to that many tasks first,
    which is worth a shuffle for a feed stored as one large row group."""
    lines = read_table(spark, root, name)
    return lines if spread is None else lines.repartition(spread)


def load_post_file(spark: SparkSession, path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Ingest one large JSON-lines file of posts, read in as many parts as its size gives.

    Parts end at line ends, so each line is read once and whole.  Rejected lines go to the
    quarantine with their reason.  Returns the stored posts.
    """
    ingest_post_feed(read_feed_text(spark, path, numbered=False), table_path, quarantine_path)
    return read_ingested_posts(spark, table_path)


def load_account_file(spark: SparkSession, path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """The same for a large JSON-lines file of accounts."""
    ingest_account_feed(read_feed_text(spark, path, numbered=False), table_path, quarantine_path)
    return read_ingested_accounts(spark, table_path)


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "ingest-posts")
    ingest_post_feed(read_feed(spark, root, "status_lines"), f"{out}/posts", f"{out}/quarantine")
    return read_ingested_posts(spark, f"{out}/posts")


INGEST_POSTS_SQL = "WITH " + INGESTED_POSTS_CTE + """
SELECT statusID, userID, userName, retweetCount, favoriteCount, filteredText, geoLat, geoLon, createdDate,
       hashTags, createdAt, CAST(createdAt AS DATE) AS createdDay, strftime(createdAt, '%Y.%m.%d') AS shortDate,
       CAST(year(createdAt) AS INT) AS year, CAST(month(createdAt) AS INT) AS month,
       CAST(day(createdAt) AS INT) AS day, file_name, line_no
FROM ingested"""


def ingest_accounts(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "ingest-accounts")
    ingest_account_feed(read_feed(spark, root, "profile_lines"), f"{out}/accounts", f"{out}/quarantine")
    return read_ingested_accounts(spark, f"{out}/accounts")


INGEST_ACCOUNTS_SQL = "WITH " + ACCOUNT_LINES_CTE + r"""
SELECT CAST(json_extract_string(line, '$.twitterID') AS BIGINT) AS twitterID,
       coalesce(json_extract_string(line, '$.userName'), 'Not Parseable') AS userName,
       json_extract_string(line, '$.screenName') AS screenName,
       CAST(json_extract_string(line, '$.followersCount') AS INTEGER) AS followersCount,
       CAST(json_extract_string(line, '$.friendsCount') AS INTEGER) AS friendsCount,
       CAST(json_extract_string(line, '$.statusesCount') AS INTEGER) AS statusesCount,
       json_extract_string(line, '$.userType') AS userType,
       CASE WHEN json_extract_string(line, '$.location') IS NULL THEN 'Not Parseable'
            ELSE regexp_replace(json_extract_string(line, '$.location'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
       END AS location,
       file_name, line_no
FROM account_lines WHERE reason IS NULL"""


def rejected_lines_of(profile_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    """Every rejected line of both feeds: source, file_name, line_no, line, reason."""
    return (rejected_account_lines(parse_account_lines(profile_lines))
            .unionByName(rejected_post_lines(parse_post_lines(status_lines))))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "quarantine")
    rejects = rejected_lines_of(read_feed(spark, root, "profile_lines"),
                                read_feed(spark, root, "status_lines"))
    rejects.write.mode("overwrite").parquet(out)
    return read_quarantine(spark, out)


REJECTED_LINES_SQL = "WITH " + POST_LINES_CTE + ", " + ACCOUNT_LINES_CTE + """
SELECT 'account' AS source, file_name, line_no, line, reason FROM account_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'post', file_name, line_no, line, reason FROM post_lines WHERE reason IS NOT NULL"""


def rejected_reason_counts_of(profile_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    """Lines per (source, reason), with reason 'valid' for accepted lines."""
    acc = parse_account_lines(profile_lines).select(F.lit("account").alias("source"), "reason")
    post = parse_post_lines(status_lines).select(F.lit("post").alias("source"), "reason")
    return (acc.unionByName(post)
            .groupBy("source", F.coalesce("reason", F.lit("valid")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))


def rejected_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return rejected_reason_counts_of(read_feed(spark, root, "profile_lines"),
                                     read_feed(spark, root, "status_lines"))


REJECTED_REASON_COUNTS_SQL = "WITH " + POST_LINES_CTE + ", " + ACCOUNT_LINES_CTE + """
SELECT 'account' AS source, coalesce(reason, 'valid') AS reason, count(*) AS lines
FROM account_lines GROUP BY ALL
UNION ALL
SELECT 'post', coalesce(reason, 'valid'), count(*) FROM post_lines GROUP BY ALL"""


# ---------------------------------------------------------------------------
# exports and round trips


def export_post_rows(posts: DataFrame, path: str) -> None:
    """Write readable posts as feed lines: exactly the ten fields, nothing else."""
    write_json_lines(counted_posts(posts).select(*POST_FIELDS), path)


def export_account_rows(accounts: DataFrame, path: str) -> None:
    """Write accounts as export lines: the eight fields, null written as null."""
    write_json_lines(accounts.select(*ACCOUNT_FIELDS), path)


def export_posts(spark: SparkSession, root: str) -> DataFrame:
    """Export readable posts, then ingest the written lines again (ten fields)."""
    out = new_run_folder(spark, "export-posts")
    export_post_rows(read_table(spark, root, "posts"), out)
    parsed = parse_post_lines(spark.read.text(out).withColumnRenamed("value", "line"))
    return parsed.filter(F.col("reason").isNull()).select(*POST_FIELDS)


EXPORT_POSTS_SQL = "WITH " + COUNTED_POSTS_CTE + """
SELECT statusID, userID, userName, retweetCount, favoriteCount, filteredText, geoLat, geoLon, createdDate,
       hashTags
FROM counted"""


def export_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Export accounts, then read the written lines back with the eight-field schema."""
    out = new_run_folder(spark, "export-accounts")
    export_account_rows(read_table(spark, root, "gamer_accounts"), out)
    return read_json_lines(spark, out, ACCOUNT_SCHEMA)


EXPORT_ACCOUNTS_SQL = """
SELECT twitterID, userName, screenName, followersCount, friendsCount, statusesCount, userType, location
FROM gamer_accounts"""


def report_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily tag report under its keyed folder and read it back."""
    out = new_run_folder(spark, "reports")
    rows = reports.hashtag_daily_counts(read_table(spark, root, "posts"),
                                        read_table(spark, root, "gamer_accounts"),
                                        DEFAULT_TAG, DEFAULT_START, DEFAULT_END)
    path = report_path(out, "query4", DEFAULT_TAG, DEFAULT_START, DEFAULT_END)
    write_json_lines(rows, path)
    return read_json_lines(spark, path, REPORT_SCHEMAS["query4"])


# The folder read back holds exactly the daily tag report.
REPORT_ROUND_TRIP_SQL = hashtag_queries.HASHTAG_DAILY_COUNTS_SQL


def build_status_texts(spark: SparkSession, root: str) -> DataFrame:
    return decode_status_texts(read_table(spark, root, "lookup_replies"))


# Stored lookup replies decoded: the first array element's integer id and text.
STATUS_TEXTS_CTE = """
lr AS (
  SELECT body, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_arr
  FROM lookup_replies
),
status_texts AS (
  SELECT CAST(json_extract_string(body, '$[0].id') AS BIGINT) AS statusID,
         min(json_extract_string(body, '$[0].text')) AS statusText
  FROM lr
  WHERE is_arr AND json_type(body, '$[0]') = 'OBJECT'
    AND json_type(body, '$[0].id') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract_string(body, '$[0].id') AS BIGINT) IS NOT NULL
    AND json_type(body, '$[0].text') = 'VARCHAR'
  GROUP BY 1
)"""

BUILD_STATUS_TEXTS_SQL = "WITH " + STATUS_TEXTS_CTE + " SELECT statusID, statusText FROM status_texts"


# ---------------------------------------------------------------------------
# the batch job


def run_report_job(spark: SparkSession, profile_lines: DataFrame, status_lines: DataFrame,
                   gazetteer: DataFrame, out_root: str, start: str | dt.date = DEFAULT_START,
                   end: str | dt.date = DEFAULT_END, tag: str = DEFAULT_TAG, term: str = DEFAULT_TERM,
                   n: int = DEFAULT_N, candidates: int | None = DEFAULT_CANDIDATES) -> DataFrame:
    """Ingest both feeds, write the five reports below ``out_root``, return their paths.

    Each run writes its ingested tables and quarantine to a folder of its own below ``out_root/_tables``;
    every report reads those written tables, so the feeds are parsed once and a
    lost executor never reaches back to the raw lines.  Each report replaces only
    its own folder, so a rerun after a stop leaves every folder complete.
    The locations report resolves the ``candidates`` most common spellings (None for all).
    Returns one row per report: report, path (relative to ``out_root``), row_count.
    """
    segments = {
        "top_locations": ("query1",),
        "top_users_by_engagement": ("query2", start, end),
        "hashtag_summary": ("query3", start, end),
        "hashtag_daily_counts": ("query4", tag, start, end),
        "latest_mentions": ("query5", term_slug(term), n),
    }
    # Every folder name is checked before any work starts: an unusable segment
    # (empty, '.' or '..') or a malformed date raises here, not after ingestion.
    date_range(start, end)
    paths = {name: report_path(out_root, *parts) for name, parts in segments.items()}

    tables = f"{out_root.rstrip('/')}/_tables/{uuid.uuid4().hex[:12]}"
    ingest_post_feed(status_lines, f"{tables}/posts", f"{tables}/quarantine_posts")
    ingest_account_feed(profile_lines, f"{tables}/accounts", f"{tables}/quarantine_accounts")
    posts = read_ingested_posts(spark, f"{tables}/posts")
    accounts = read_ingested_accounts(spark, f"{tables}/accounts").select(*ACCOUNT_FIELDS)

    # The ingested table holds valid posts only and is partitioned by UTC day:
    # each report reads just the columns it uses and, for a range, those days.
    planned = {
        "top_locations": reports.top_locations(accounts, gazetteer, candidates),
        "top_users_by_engagement": reports.top_users_by_engagement(posts, accounts, start, end, validated=True),
        "hashtag_summary": reports.hashtag_summary(posts, start, end, validated=True),
        "hashtag_daily_counts": reports.hashtag_daily_counts(posts, accounts, tag, start, end, validated=True),
        "latest_mentions": reports.latest_mentions(posts, term, n, validated=True),
    }
    written = []
    for name, df in planned.items():
        path = paths[name]
        write_json_lines(df, path)
        count = read_json_lines(spark, path, REPORT_SCHEMAS[segments[name][0]]).count()
        written.append((name, path[len(out_root.rstrip("/")) + 1:], count))
    return spark.createDataFrame(written, "report string, path string, row_count bigint")


def run_reports(spark: SparkSession, root: str) -> DataFrame:
    return run_report_job(spark, read_feed(spark, root, "profile_lines"),
                          read_feed(spark, root, "status_lines"), read_table(spark, root, "places"),
                          new_run_folder(spark, "run-reports"))
