"""Data-quality checks over stored posts and accounts.

These look at every stored row, counted or not: repeated ids, authors that
cannot be found, and handles that do not belong to the id that used them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletalk.schemas import ACCOUNT_FIELDS, POST_FIELDS


def _row_digest(df: DataFrame, fields: list[str]) -> Column:
    """A digest that is equal for rows with equal fields, nulls included."""
    # Adding zero turns -0.0 into 0.0, which grouping also holds equal.
    same = [(F.col(f) + 0.0).alias(f) if df.schema[f].dataType.typeName() == "double" else F.col(f) for f in fields]
    return F.sha2(F.to_json(F.struct(*same), {"ignoreNullFields": "false"}), 256).alias("_version")


def duplicate_posts(posts: DataFrame) -> DataFrame:
    """Post ids stored more than once: copies, distinct versions, highest counts.

    Versions are told apart by a digest of the whole row, so only ids, digests and
    counters are shuffled, and copies are combined before.
    """
    versions = posts.groupBy("statusID", _row_digest(posts, POST_FIELDS)).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("retweetCount").alias("retweetCount"),
        F.max("favoriteCount").alias("favoriteCount"))
    return (versions.groupBy("statusID")
            .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants"),
                 F.max("retweetCount").alias("max_retweetCount"),
                 F.max("favoriteCount").alias("max_favoriteCount"))
            .filter(F.col("copies") > 1))


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Account ids listed more than once: copies, distinct versions, distinct handles."""
    versions = accounts.groupBy("twitterID", "screenName", _row_digest(accounts, ACCOUNT_FIELDS)).agg(
        F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("twitterID")
            .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants"),
                 F.countDistinct("screenName").alias("handles"))
            .filter(F.col("copies") > 1))


def unmatched_post_authors(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posts whose author id, handle, or both are unknown to the accounts."""
    ids = accounts.select(F.col("twitterID").alias("_aid")).distinct().withColumn("id_found", F.lit(True))
    handles = (accounts.select(F.col("screenName").alias("_handle")).distinct()
               .withColumn("handle_found", F.lit(True)))
    p = posts.select("statusID", "userID", "userName")
    flagged = (p.join(ids, p["userID"] == ids["_aid"], "left")
               .join(handles, p["userName"] == handles["_handle"], "left")
               .select("statusID", "userID", "userName",
                       F.coalesce("id_found", F.lit(False)).alias("id_found"),
                       F.coalesce("handle_found", F.lit(False)).alias("handle_found")))
    return flagged.filter(~(F.col("id_found") & F.col("handle_found")))


def handle_id_mismatches(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """(userID, handle) pairs whose id is known but none of its account rows has that handle.

    Posts are first reduced to one row per (userID, userName) with a count and
    accounts to distinct (id, handle) pairs, so the join sees distinct pairs
    only, however often an account is stored.
    """
    pairs = posts.groupBy("userID", "userName").agg(F.count(F.lit(1)).alias("posts"))
    acc = accounts.select(F.col("twitterID").alias("_aid"), F.col("screenName").alias("_sn")).distinct()
    joined = pairs.join(acc, pairs["userID"] == acc["_aid"], "inner")
    grouped = joined.groupBy("userID", "userName").agg(
        F.max("posts").alias("posts"),
        F.array_sort(F.collect_set("_sn")).alias("screenNames"),
        F.max(F.col("_sn") == F.col("userName")).alias("_matched"))
    return (grouped.filter(~F.col("_matched"))
            .select("userID", "userName", "screenNames",
                    F.exists("screenNames", lambda s: F.lower(s) == F.lower(F.col("userName"))).alias("case_only"),
                    "posts"))
