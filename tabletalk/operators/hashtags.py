"""Hashtag building blocks: occurrences, counts, totals, rankings and summaries.

Tags are compared exactly (case-sensitive, '#' kept) unless a function says it
folds case.  All counting goes through ``groupBy`` with map-side partial
aggregation, which absorbs hot tags before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletalk.operators.posts import distinct_lower_tags
from tabletalk.operators.ranking import count_order, top_k_ranked
from tabletalk.schemas import ALL_TAGS_LABEL, OTHER_TAGS_LABEL


def explode_hashtags(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per tag occurrence: ``*keep``, ``tag_index`` (0-based) and ``hashTag``."""
    return posts.select(*(keep or []), F.posexplode("hashTags").alias("tag_index", "hashTag"))


def hashtag_counts(posts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Occurrences per exact tag (and ``keys``); repeats within a post count."""
    keys = keys or []
    tags = posts.select(*keys, F.explode("hashTags").alias("hashTag"))
    return tags.groupBy(*keys, "hashTag").agg(F.count(F.lit(1)).alias("count"))


def hashtag_totals(counts: DataFrame) -> DataFrame:
    """One row: distinct tags and all occurrences (0, not null, when empty)."""
    return counts.agg(F.count(F.lit(1)).alias("distinctTags"),
                      F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("totalUses"))


def top_hashtags(counts: DataFrame, k: int, keys: list[str] | None = None) -> DataFrame:
    """First k tags (per ``keys``) by count desc, lower-cased tag, tag; ``rank_no`` 1..k."""
    return top_k_ranked(counts, count_order("hashTag"), k, "rank_no", keys)


def hashtag_remainder(counts: DataFrame, k: int) -> DataFrame:
    """One row: occurrences outside the top k tags."""
    return _summary_numbers(counts, top_hashtags(counts, k)).select(
        (F.col("totalUses") - F.col("topUses")).alias("remainder"))


def _summary_numbers(counts: DataFrame, top: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """distinctTags, totalUses and topUses per ``keys`` (one row when no keys).

    Both inputs derive from the same counts, so Spark reuses one exchange for
    them.  They meet through a union and a tiny aggregate rather than a join.
    """
    keys = keys or []
    totals = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinctTags"),
                                       F.sum("count").alias("totalUses"),
                                       F.lit(None).cast("long").alias("topUses"))
    tops = top.groupBy(*keys).agg(F.lit(None).cast("long").alias("distinctTags"),
                                  F.lit(None).cast("long").alias("totalUses"),
                                  F.sum("count").alias("topUses"))
    merged = totals.unionByName(tops).groupBy(*keys).agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
          for c in ("distinctTags", "totalUses", "topUses")])
    return merged


def hashtag_summary_rows(counts: DataFrame, k: int, keys: list[str] | None = None,
                         groups: DataFrame | None = None) -> DataFrame:
    """Summary sections: 0 = ('All HashTags', distinct tags), 1 = top k tags with
    rank_no, 2 = ('Other HashTags', occurrences outside the top k).

    Columns: *keys, section, rank_no, hashTag, count.  With ``keys``, ``groups``
    lists every key combination that must get both summary rows even when it
    has no tags.
    """
    keys = keys or []
    top = top_hashtags(counts, k, keys)
    numbers = _summary_numbers(counts, top, keys)
    if keys and groups is not None:
        numbers = (groups.select(*keys).distinct().join(numbers, keys, "left")
                   .na.fill(0, ["distinctTags", "totalUses", "topUses"]))
    summary = numbers.select(*keys, F.explode(F.array(
        F.struct(F.lit(0).alias("section"), F.lit(0).alias("rank_no"),
                 F.lit(ALL_TAGS_LABEL).alias("hashTag"), F.col("distinctTags").alias("count")),
        F.struct(F.lit(2).alias("section"), F.lit(0).alias("rank_no"),
                 F.lit(OTHER_TAGS_LABEL).alias("hashTag"),
                 (F.col("totalUses") - F.col("topUses")).alias("count")))).alias("s")
    ).select(*keys, "s.*")
    ranked = top.select(*keys, F.lit(1).alias("section"), F.col("rank_no").cast("int"), "hashTag",
                        F.col("count").cast("long"))
    return summary.unionByName(ranked)


def daily_tag_counts_by_id(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posts per (lower-cased tag, userType, day), each post once per tag, authors by id."""
    from tabletalk.operators.authors import daily_counts_by_id

    tagged = posts.select("userID", "createdDay", F.explode(distinct_lower_tags()).alias("hashTag"))
    return daily_counts_by_id(tagged, accounts, ["hashTag"])


def tag_pairs(posts: DataFrame) -> DataFrame:
    """Per post, every unordered pair of its distinct lower-cased tags (a < b)."""
    sorted_tags = posts.select(F.array_sort(distinct_lower_tags()).alias("tags")).filter(F.size("tags") > 1)
    firsts = sorted_tags.select("tags", F.posexplode("tags").alias("pos", "tag_a"))
    return firsts.select("tag_a", F.explode(F.slice("tags", F.col("pos") + 2, F.size("tags"))).alias("tag_b"))


def hashtag_cooccurrence(posts: DataFrame, min_posts: int = 1) -> DataFrame:
    """Posts sharing each pair of distinct lower-cased tags, at least ``min_posts``."""
    return (tag_pairs(posts).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
            .filter(F.col("posts") >= min_posts))


def hashtag_first_use(posts: DataFrame) -> DataFrame:
    """Per lower-cased tag: earliest instant, its post id and handle, and post count.

    ``min`` over a struct ordered (instant, id) picks the earliest post with the
    smallest id on ties, as a mergeable aggregate with partial aggregation.
    """
    tagged = posts.select(F.explode(distinct_lower_tags()).alias("hashTag"),
                          F.struct("createdAt", "statusID", "userName").alias("first"))
    return (tagged.groupBy("hashTag")
            .agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("posts"))
            .select("hashTag", F.col("first.createdAt").alias("first_at"),
                    F.col("first.statusID").alias("first_statusID"),
                    F.col("first.userName").alias("first_userName"), "posts"))


def month_of(day_col: str = "createdDay"):
    return F.date_format(F.col(day_col), "yyyy.MM")


def week_start(day_col: str = "createdDay"):
    """The Monday that starts a date's week (pure date arithmetic, zone independent)."""
    day = F.col(day_col)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_tag_trend(posts: DataFrame) -> DataFrame:
    """Posts per lower-cased tag and week, with the previous calendar week's count.

    A post counts once per tag.  ``prev_posts`` is 0 when the tag had no post in
    the week before; the window per tag spans only that tag's weeks, so even the
    busiest tag is a handful of rows per partition.
    """
    weekly = (posts.select(F.explode(distinct_lower_tags()).alias("hashTag"), week_start().alias("week"))
              .groupBy("hashTag", "week").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("hashTag").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev = F.when(prev_week == F.date_sub("week", 7), F.lag("posts").over(w)).otherwise(F.lit(0))
    return (weekly.withColumn("prev_posts", prev.cast("long"))
            .withColumn("change", F.col("posts") - F.col("prev_posts")))
