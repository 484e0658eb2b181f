"""Follow gazetteer renames until each spelling reaches a stable place name.

A gazetteer row maps a spelling (query) to an address, and an address can be a
query again.  Starting from every query, one lookup per round follows the chain
for all spellings at once, as a join of the open chains with the gazetteer.
A chain closes when the current name is not a query or maps to itself; it is
cyclic when the next name was already visited.  Each round's join result is
checkpointed, so lineage stays one round long and a lost executor only
recomputes the current round.  Rounds are bounded by the longest chain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def place_alias_closure(gazetteer: DataFrame) -> DataFrame:
    """Columns: query, canonical, steps, cyclic, geoLat, geoLon (one row per query).

    ``steps`` counts the renames up to the stable name, or on a cycle the different names
    met.  Coordinates are those of the stable name's own row if it has one, otherwise of the
    last row that was followed.
    """
    look = gazetteer.select(F.col("query").alias("_q"), F.col("address").alias("_a"),
                            F.col("geoLat").alias("_lat"), F.col("geoLon").alias("_lon"))
    state = gazetteer.select("query", F.col("query").alias("cur"), F.array("query").alias("path"),
                             F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"))
    known = F.col("_q").isNotNull()
    here = [F.when(known, F.col("_lat")).otherwise(F.col("lat")).alias("geoLat"),
            F.when(known, F.col("_lon")).otherwise(F.col("lon")).alias("geoLon")]
    stable = ~known | (F.col("_a") == F.col("cur"))
    seen = F.array_contains("path", F.col("_a"))
    cycle = F.slice("path", F.array_position("path", F.col("_a")).cast("int"), F.size("path"))
    finished: list[DataFrame] = []
    while True:
        step = state.join(look, state["cur"] == look["_q"], "left").checkpoint()
        finished.append(step.filter(stable).select(
            "query", F.col("cur").alias("canonical"), (F.size("path") - 1).alias("steps"),
            F.lit(False).alias("cyclic"), *here))
        finished.append(step.filter(~stable & seen).select(
            "query", F.array_min(cycle).alias("canonical"), F.size("path").alias("steps"),
            F.lit(True).alias("cyclic"), *here))
        state = step.filter(~stable & ~seen).select(
            "query", F.col("_a").alias("cur"), F.concat("path", F.array("_a")).alias("path"),
            F.col("_lat").alias("lat"), F.col("_lon").alias("lon"))
        if state.isEmpty():
            return reduce(DataFrame.unionByName, finished)
