"""Bursts of hashtags, topics of hashtags, and gaps in a series of instants."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletalk.operators.hashtags import tag_pairs
from tabletalk.operators.posts import distinct_lower_tags
from tabletalk.session import stored


class Run(NamedTuple):
    """A stretch of days under decision: the best total so far, its length in days, where it began."""

    total: float
    days: int  # in all bursts so far, counted negatively: fewer is better
    begin: int
    before: tuple | None  # the bursts before it


def best_runs(days: list[int], scores: list[float], gaps: list[float], cost: float) -> list[tuple[int, int]]:
    """Index ranges of the separate runs with the highest total score, less ``cost`` per run.

    ``scores`` belong to ``days``; ``gaps[i]`` is the summed score of the days between
    ``days[i - 1]`` and ``days[i]``.  At a tie, the runs with the fewest days.
    """
    out, inside = (0.0, 0, None), None
    for i, day in enumerate(days):
        fresh = Run(out[0] - cost + scores[i], out[1] - 1, i, out[2])
        if inside is not None:
            longer = inside._replace(total=inside.total + gaps[i] + scores[i], days=inside.days - (day - days[i - 1]))
            fresh = max(fresh, longer, key=lambda r: r[:2])
        inside = fresh
        out = max(out, (inside.total, inside.days, (inside.before, inside.begin, i)), key=lambda o: o[:2])
    found, chain = [], out[2]
    while chain:
        chain, begin, end = chain
        found.append((begin, end))
    return found[::-1]


def hashtag_bursts(posts: DataFrame) -> DataFrame:
    """Periods in which a tag was used far more than usual: hashTag, first_day, last_day, posts, weight.

    In a burst, a tag's share of the day's posts is taken to be twice its usual one; a day
    weighs as much as that explains its posts better, and a burst must outweigh the choice of
    its start among all days.  Tags used too rarely for that are left out before any series
    is built.  A series has one row per day with the tag, so a group is never larger than the
    calendar; days without posts count through running totals.
    """
    # A null tag stands for all posts of a day.
    tags = F.array_append(distinct_lower_tags(), F.lit(None).cast("string"))
    counts = stored(posts.select("createdDay", F.explode(tags).alias("hashTag")).groupBy("hashTag", "createdDay").agg(
        F.count(F.lit(1)).alias("r")), "tag-days")
    daily = counts.filter("hashTag IS NULL").select("createdDay", F.col("r").alias("d"))
    span = daily.agg(F.datediff(F.max("createdDay"), F.min("createdDay")) + 1, F.sum("d")).first()
    cost, total = math.log(span[0] or 1), span[1] or 1
    # Days are few, so their running total may pass through one task.
    so_far = Window.orderBy("createdDay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calendar = daily.withColumn("d_so_far", F.sum("d").over(so_far))
    counts = counts.filter("hashTag IS NOT NULL")
    frequent = counts.groupBy("hashTag").agg(F.sum("r").alias("uses")).filter(
        (F.col("uses") * math.log(2) > cost) & (F.col("uses") * 2 < total))
    day = F.struct(F.unix_date("createdDay").alias("day"), "r", "d", "d_so_far")
    series = counts.join(frequent, "hashTag").join(calendar, "createdDay").groupBy("hashTag", "uses").agg(
        F.sort_array(F.collect_list(day)).alias("s"))

    @F.pandas_udf("array<struct<first:int,last:int,posts:long,weight:double>>")
    def bursts(uses: pd.Series, day: pd.Series, r: pd.Series, d: pd.Series, d_so_far: pd.Series) -> pd.Series:
        found = []
        for n, days, with_tag, posted, running in zip(uses, day, r, d, d_so_far):
            rate = math.log((1 - 2 * n / total) / (1 - n / total))
            scores = with_tag * math.log(2) + (posted - with_tag) * rate
            gaps = (np.diff(running, prepend=0) - posted) * rate
            found.append([{"first": days[a], "last": days[b], "posts": with_tag[a:b + 1].sum(),
                           "weight": scores[a:b + 1].sum() + gaps[a + 1:b + 1].sum()}
                          for a, b in best_runs(days.tolist(), scores.tolist(), gaps.tolist(), cost)])
        return pd.Series(found, dtype=object)

    found = series.select("hashTag", F.explode(bursts("uses", "s.day", "s.r", "s.d", "s.d_so_far")).alias("b"))
    return found.select("hashTag", F.date_from_unix_date("b.first").alias("first_day"),
                        F.date_from_unix_date("b.last").alias("last_day"), "b.posts", "b.weight")


def hashtag_communities(posts: DataFrame, min_posts: int = 3, rounds: int = 50) -> DataFrame:
    """Topics of tags by how often they are used together: hashTag, community, size.

    Tags are linked if at least ``min_posts`` posts share them and more than twice as many as
    chance would.  Labels then spread along the links: in each round every tag takes the label
    with most votes, weighted by shared posts, until nothing changes.
    """
    # A null tag stands for all posts; it never joins.
    uses = stored(posts.select(F.explode(F.array_append(distinct_lower_tags(), F.lit(None).cast("string"))).alias("tag")).groupBy(
        "tag").agg(F.count(F.lit(1)).alias("n")), "tag-uses")
    n = uses.agg(F.coalesce(F.max(F.when(F.isnull("tag"), F.col("n"))), F.lit(0))).first()[0]
    pairs = tag_pairs(posts).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("w")).filter(F.col("w") >= min_posts)
    pairs = pairs.join(uses.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a").join(
        uses.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
    whole = "decimal(19,0)"  # products of counts may exceed 64 bits
    by_chance = F.col("n_a").cast(whole) * F.col("n_b").cast(whole)
    links = pairs.filter(F.col("w").cast(whole) * F.lit(n).cast(whole) > by_chance * 2).select(
        F.explode(F.array(F.struct(F.col("tag_a").alias("voter"), F.col("tag_b").alias("tag"), "w"),
                          F.struct(F.col("tag_b").alias("voter"), F.col("tag_a").alias("tag"), "w"))).alias("l")).select("l.*")
    links = stored(links, "tag-links")
    own = links.groupBy("tag").agg(F.max("w").alias("w")).select(F.col("tag").alias("voter"), "tag", "w")
    links = stored(links.unionByName(own), "tag-votes")
    labels = stored(links.select("tag", F.col("tag").alias("label")).distinct(), "tag-labels")
    for _ in range(rounds):
        votes = links.join(labels.withColumnRenamed("tag", "voter"), "voter").groupBy("tag", "label").agg(
            F.sum("w").alias("votes"))
        best = votes.groupBy("tag").agg(F.min(F.struct((-F.col("votes")).alias("v"), "label")).alias("best"))
        labels, before = stored(best.select("tag", "best.label"), "tag-labels"), labels
        if labels.join(before, ["tag", "label"], "left_anti").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("tag").alias("hashTag"), F.col("label").alias("community"), "size")


def gaps_between(instants: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Stretches of over ``min_minutes`` between two neighbouring instants (``at``) without another.

    Neighbours are found within each hour; only the first and last instant of every hour
    then pass through one task, to find the gaps that cross hours.
    """
    hour = F.floor(F.unix_micros("at") / F.lit(3_600_000_000))
    seen = instants.select("at", hour.alias("hour")).distinct()
    inside = seen.select(F.lag("at").over(Window.partitionBy("hour").orderBy("at")).alias("gap_start"),
                         F.col("at").alias("gap_end"))
    ends = stored(seen.groupBy("hour").agg(F.min("at").alias("first"), F.max("at").alias("last")), "hours")
    across = ends.select(F.lag("last").over(Window.orderBy("hour")).alias("gap_start"), F.col("first").alias("gap_end"))
    apart = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return inside.union(across).filter(apart > min_minutes * 60_000_000).select(
        "gap_start", "gap_end", F.floor(apart / F.lit(60_000_000)).alias("minutes"))
