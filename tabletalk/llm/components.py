"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.llm.common import materialise


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (long columns ``a``, ``b``) to the smallest node it reaches.

    Alternates two steps that keep all connections: each node hands its larger neighbours
    to its smallest neighbour, then does the same with its smaller neighbours.  Long chains
    shorten by about half each time, until every component is a star around its smallest
    node.  Neighbour lists are never gathered; each step is an aggregate and a join.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        edges = materialise(spark, edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v")).distinct()
        before = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy(F.col("u").alias("centre")).agg(F.min("v").alias("low")).select(
            "centre", F.least("centre", "low").alias("low"))
        outward = edges.join(lowest, edges["v"] == lowest["centre"]).select(
            F.col("u"), F.col("low").alias("v")).distinct()
        lowest = outward.groupBy(F.col("u").alias("centre")).agg(F.min("v").alias("low"))
        inward = outward.join(lowest, outward["u"] == lowest["centre"])
        edges = inward.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                                F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")
                              ).select("e.*").filter("u != v").distinct()
