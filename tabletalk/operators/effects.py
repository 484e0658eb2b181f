"""Which hashtags go with more likes and shares, whoever uses them.

The logarithm of a post's likes and shares is explained as one common level, plus an effect of
its author, plus an effect of each of its tags.  Effects are held small by a penalty on their
squares, so rare authors and tags stay near zero.  The best effects solve one linear equation
per author and tag.  Their coefficients are counts of posts that two of them share, so posts are
read once.  Each post has one author, whose effect follows from those of the tags; so conjugate
gradients only search for the tags' effects, and the counts stay where they are in every step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletalk.operators.posts import distinct_lower_tags
from tabletalk.session import stored


def hashtag_effect(posts: DataFrame, penalty: float = 10.0) -> DataFrame:
    """``hashTag``, ``posts`` and ``factor``: above 1 if the tag goes with more likes and shares.

    Posts with negative likes or shares are left out.  Repeated posts count each time.
    """
    # The first character keeps authors and tags apart.
    parts = F.array_append(F.transform(distinct_lower_tags(), lambda t: F.concat(F.lit("#"), t)),
                           F.concat(F.lit("@"), F.col("userID").cast("string")))
    earned = F.log1p(F.col("favoriteCount").cast("double") + F.col("retweetCount").cast("double"))
    rows = posts.filter("favoriteCount >= 0 AND retweetCount >= 0").select(parts.alias("parts"), earned.alias("value"))
    found = additive_effects(rows, "left(part, 1) = '@'", penalty)
    return found.filter("left(part, 1) = '#'").select(
        F.expr("substring(part, 2)").alias("hashTag"), F.col("n").alias("posts"), F.exp("effect").alias("factor"))


def additive_effects(rows: DataFrame, once: str, penalty: float, tolerance: float = 1e-9) -> DataFrame:
    """``part``, ``n`` (rows with it) and ``effect`` for rows of distinct ``parts`` and a ``value``.

    Minimises the squared errors of ``value`` = level + sum of the effects of ``parts``, plus
    ``penalty`` (above 0) times the squared effects.  ``once`` is a condition on ``part`` that
    holds for exactly one part of every row.  Effects are off by ``tolerance`` at most, unless
    the sums are so large that double precision ends earlier.
    """
    if not penalty > 0:
        raise ValueError("penalty must be above 0")
    split = rows.select("value", F.expr(f"filter(parts, part -> {once})[0]").alias("one"),
                        F.expr(f"filter(parts, part -> NOT ({once}))").alias("others"))
    pairs = split.select("value", "others", F.explode("others").alias("part")).select(
        "part", "value", F.explode("others").alias("other"))
    pairs = stored(pairs.groupBy("part", "other").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value")), "shared-rows")
    # Each ``one`` with every other part, and with null for all of its rows.
    links = split.select("one", "value", F.explode(F.array_append("others", F.lit(None).cast("string"))).alias("part"))
    links = links.groupBy("one", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    of_one = Window.partitionBy("one")
    links = links.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "one").select(
        "one", "part", "n", F.max(F.when(F.col("part").isNull(), F.col("n"))).over(of_one).alias("one_n"),
        F.max(F.when(F.col("part").isNull(), F.col("value"))).over(of_one).alias("one_value"))
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _solved(pairs, links, of_one, penalty, tolerance)
    finally:
        links.unpersist()


def _solved(pairs: DataFrame, links: DataFrame, of_one: Window, penalty: float, tolerance: float) -> DataFrame:
    n, share = F.col("n"), F.col("n") / (F.col("one_n") + penalty)
    total, value = links.filter("part IS NULL").agg(
        F.sum(penalty * share), F.sum(penalty * F.col("one_value") / (n + penalty))).first()
    if not total:
        return pairs.select("part", "n", F.lit(0.0).alias("effect"))

    # What is left of each part's equation once the level and the effects of ``one`` are put in.
    taken = links.filter("part IS NOT NULL").groupBy("part").agg(
        F.sum(share * F.col("one_n")).alias("taken_n"), F.sum(share * F.col("one_value")).alias("taken_value"),
        F.sum(share * n).alias("taken_own"))
    state = pairs.filter("part = other").drop("other").join(taken, "part").withColumn("weight", n - F.col("taken_n"))
    state = stored(state.select(
        "part", "n", "weight", (n + penalty - F.col("taken_own") - F.col("weight") * F.col("weight") / total).alias("scale"),
        F.lit(0.0).alias("effect"), (F.col("value") - F.col("taken_value") - F.col("weight") * (value / total)).alias("left")), "effects")
    state = state.withColumn("step", F.col("left") / F.col("scale"))
    size, moved = state.agg(F.coalesce(F.sum(F.col("left") * F.col("left")), F.lit(0.0)), F.sum(F.col("weight") * F.col("step"))).first()
    # No equation's solution is further off than what is left of all of them, over the penalty.
    enough = max(tolerance * penalty, 1e-13 * size ** 0.5) ** 2
    while size > enough:
        steps = state.select("part", "step")
        direct = pairs.select("part", "other", "n").join(steps.withColumnRenamed("part", "other"), "other").select(
            "part", (n * F.col("step")).alias("pull"))
        through = links.join(steps, "part").select("part", (-share * F.sum(n * F.col("step")).over(of_one)).alias("pull"))
        pull = direct.union(through).groupBy("part").agg(F.sum("pull").alias("pull"))
        state = stored(state.join(pull, "part").withColumn(
            "pull", F.col("pull") + penalty * F.col("step") - F.col("weight") * (moved / total)), "effects")
        left, step, pull, weight, scale = (F.col(c) for c in ("left", "step", "pull", "weight", "scale"))
        s = state.agg(*(F.sum(product).alias(name) for name, product in {
            "step_pull": step * pull, "left_left": left * left / scale, "left_pull": left * pull / scale,
            "pull_pull": pull * pull / scale, "weight_left": weight * left / scale, "weight_pull": weight * pull / scale,
            "size": left * left, "size_left_pull": left * pull, "size_pull": pull * pull}.items())).first()
        far = s.left_left / s.step_pull
        keep = max(0.0, 1 - 2 * far * s.left_pull / s.left_left + far * far * s.pull_pull / s.left_left)
        size = s.size - 2 * far * s.size_left_pull + far * far * s.size_pull
        moved = s.weight_left - far * s.weight_pull + keep * moved
        state = state.select("part", "n", "weight", "scale", (F.col("effect") + far * step).alias("effect"),
                             (left - far * pull).alias("left"), ((left - far * pull) / scale + keep * step).alias("step"))

    level = (value - (state.agg(F.sum(F.col("weight") * F.col("effect"))).first()[0] or 0.0)) / total
    explained = F.coalesce(F.sum(n * F.col("effect")).over(of_one), F.lit(0.0))
    ones = links.join(state.select("part", "effect"), "part", "left").withColumn("explained", explained).filter("part IS NULL")
    ones = stored(ones.select(F.col("one").alias("part"), "n", (
        (F.col("one_value") - n * level - F.col("explained")) / (n + penalty)).alias("effect")), "effects")
    return state.select("part", "n", "effect").union(ones)
