"""Rank accounts by who mentions whom.

An account's score is the chance that an endless reader is at it: in each step the reader
follows a random mention with probability 0.85 and otherwise, or where an account mentions
nobody, jumps to a random account.  Those jumps are equally likely for all accounts, so they
scale every score alike: it is enough to add up what each account passes on along its
mentions, hop by hop, and to divide by the total at the end.  Only accounts that are mentioned
take part in the hops, and what is still under way shrinks by at least 0.85 in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletalk.session import stored

DAMPING = 0.85
MENTION = r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def mention_links(posts: DataFrame) -> DataFrame:
    """Distinct links from an account to each other account it mentions, in lower case."""
    named = F.regexp_extract_all("filteredText", F.lit(MENTION), F.lit(1))
    return posts.select(F.lower("userName").alias("source"), F.explode(F.array_distinct(
        F.transform(named, lambda n: F.lower(n)))).alias("account")).filter("source != account").distinct()


def mention_accounts(posts: DataFrame) -> DataFrame:
    """Every account that wrote or is mentioned, once."""
    named = F.regexp_extract_all("filteredText", F.lit(MENTION), F.lit(1))
    return posts.select(F.explode(F.array_append(named, F.col("userName"))).alias("n")).select(
        F.lower("n").alias("account")).distinct()


def influence(accounts: DataFrame, links: DataFrame, tolerance: float = 1e-10, hops: int = 4) -> DataFrame:
    """``account``, ``mentioned_by`` and ``score`` of every account; the scores add up to 1.

    Stops when less than ``tolerance`` of all scores is still under way.  ``hops`` steps run
    between two writes of the intermediate state to shared storage.
    """
    accounts = stored(accounts, "accounts")
    weights = links.groupBy("source").agg(F.count(F.lit(1)).alias("links"))
    links = stored(links.join(weights, "source").select("source", "account", "links"), "mention-links")
    n = accounts.count()

    def passed_on(state: DataFrame) -> DataFrame:
        """What accounts receive from the accounts of ``state`` that mention them."""
        sent = state.select(F.col("account").alias("source"), "moving").join(links, "source")
        return sent.groupBy("account").agg((DAMPING * F.sum(F.col("moving") / F.col("links"))).alias("moving"))

    # Everybody starts with 1 and passes it on, so the first hop needs no join.
    state = links.groupBy("account").agg(F.count(F.lit(1)).alias("mentioned_by"),
                                         (DAMPING * F.sum(1 / F.col("links"))).alias("moving"))
    state = stored(state.select("account", "mentioned_by", (1 + F.col("moving")).alias("total"), "moving"), "influence")
    # From now on only accounts that are mentioned themselves have something to pass on.
    links = stored(links.join(state.select(F.col("account").alias("source")), "source", "left_semi"), "mention-links")
    while (state.agg(F.sum("moving")).first()[0] or 0) > tolerance * n:
        for _ in range(hops):
            came = passed_on(state).withColumnRenamed("moving", "came")
            state = state.join(came, "account", "left").select(
                "account", "mentioned_by", (F.col("total") + F.coalesce("came", F.lit(0.0))).alias("total"),
                F.coalesce("came", F.lit(0.0)).alias("moving"))
        state = stored(state, "influence")
    sums = state.agg(F.coalesce(F.sum("total"), F.lit(0.0)), F.count(F.lit(1))).first()
    everything = sums[0] + n - sums[1]  # accounts that nobody mentions keep their 1
    return accounts.join(state, "account", "left").select(
        "account", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"),
        (F.coalesce("total", F.lit(1.0)) / F.lit(float(everything or 1))).alias("score"))
