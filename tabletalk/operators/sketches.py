"""Approximate and distribution summaries.

Distinct tags per month use HyperLogLog++ (``approx_count_distinct``), a
mergeable sketch with partial aggregation, so memory per group is fixed however
hot the group is; months hold hundreds of tags or more, where its error is far
inside a 5% bound.  Distinct authors per tag are counted exactly: most tags have
a handful of authors, and there a single sketch-register collision is already
more than 5% of the answer.  The exact count is a two-phase aggregate (distinct
(tag, author) pairs first, reduced map-side, then a count per tag), so a hot
tag still never gathers its rows in one task.  Quantiles are computed from a value histogram: posts are reduced to
(value, weight) pairs per group, and running sums find each quantile's value,
first over value buckets and then inside the one bucket that holds the rank.
That is exact, never sorts a group's rows, and handles the weights that a join
with repeated account rows introduces.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletalk.functions.numbers import engagement
from tabletalk.operators.posts import distinct_lower_tags
from tabletalk.session import stored

# Relative standard deviation of the distinct-count sketch (2^14 registers).
DISTINCT_RSD = 0.01


def approx_distinct_tags_per_month(posts: DataFrame) -> DataFrame:
    tags = posts.select(F.date_format("createdDay", "yyyy.MM").alias("month"),
                        F.explode("hashTags").alias("hashTag"))
    return tags.groupBy("month").agg(
        F.approx_count_distinct("hashTag", DISTINCT_RSD).cast("double").alias("distinct_tags"))


def approx_distinct_authors_per_tag(posts: DataFrame) -> DataFrame:
    pairs = posts.select(F.explode(distinct_lower_tags()).alias("hashTag"), "userID").distinct()
    return pairs.groupBy("hashTag").agg(F.count(F.lit(1)).cast("double").alias("authors"))


def heavy_hashtags(counts: DataFrame, share: float) -> DataFrame:
    """Tags whose occurrences reach ``share`` of all occurrences.

    The total is a scalar subquery: Spark runs the one-row aggregate once and
    hands the value to every task that filters the counts.
    """
    total = counts.agg(F.sum("count")).scalar()
    return (counts.filter(F.col("count") >= F.lit(Decimal(str(share))) * total)
            .select("hashTag", F.col("count").alias("estimate")))


# Width of the value buckets of the two-level quantile search.
QUANTILE_BUCKET = 4096


def engagement_quantiles(posts: DataFrame, accounts: DataFrame,
                         quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per userType: joined post count and the value at rank ceil(q * n) for each q.

    Posts join accounts by handle (repeats multiply).  Columns: userType, posts,
    and one ``p<percent>`` column per quantile.

    The search is exact and bounded per task.  Running sums are taken first
    over value buckets of width ``QUANTILE_BUCKET`` (at most 2^33 / 4096 rows
    per category for 64-bit sums of two 32-bit counts, far fewer in practice),
    which locates the bucket holding each quantile's rank; a second running sum
    then orders only the distinct values of those buckets (at most 4096 each).
    Both read the histogram from shared storage, so posts are scanned once, when
    this function is called.
    """
    hist = posts.groupBy("userName", engagement().alias("value")).agg(F.count(F.lit(1)).alias("w"))
    acc = accounts.groupBy(F.col("screenName").alias("_handle"), "userType").agg(F.count(F.lit(1)).alias("_m"))
    by_type = stored(hist.join(acc, hist["userName"] == acc["_handle"], "inner")
               .groupBy("userType", "value").agg(F.sum(F.col("w") * F.col("_m")).alias("w"))
               .withColumn("bucket", F.floor(F.col("value") / F.lit(QUANTILE_BUCKET))), "engagement-histogram")
    buckets = by_type.groupBy("userType", "bucket").agg(F.sum("w").alias("bw"))
    running = Window.partitionBy("userType").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (buckets.withColumn("_hi", F.sum("bw").over(running))
               .withColumn("_n", F.sum("bw").over(Window.partitionBy("userType"))))
    names = ["p" + format(q * 100, "g").replace(".", "_") for q in quantiles]
    targets = F.explode(F.array(*[
        F.struct(F.lit(name).alias("q"), F.ceil(F.lit(Decimal(str(q))) * F.col("_n")).alias("target"))
        for q, name in zip(quantiles, names)]))
    picks = (buckets.select("userType", "bucket", "bw", "_hi", "_n", targets.alias("t"))
             .filter((F.col("_hi") - F.col("bw") < F.col("t.target")) & (F.col("t.target") <= F.col("_hi")))
             .select("userType", "bucket", "_n", F.col("t.q").alias("q"),
                     (F.col("t.target") - (F.col("_hi") - F.col("bw"))).alias("need")))
    inside = by_type.join(picks, ["userType", "bucket"])
    within = Window.partitionBy("userType", "q").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    found = (inside.withColumn("_cum", F.sum("w").over(within))
             .filter(F.col("_cum") >= F.col("need"))
             .groupBy("userType", "q").agg(F.min("value").alias("value"), F.max("_n").alias("_n")))
    return found.groupBy("userType").agg(
        F.max("_n").alias("posts"),
        *[F.max(F.when(F.col("q") == name, F.col("value"))).alias(name) for name in names])
