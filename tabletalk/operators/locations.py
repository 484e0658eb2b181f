"""Account locations: cleaning, counting, resolving against a gazetteer.

Free-text locations are resolved without calling a geocoding service: a
gazetteer table (``query, address, geoLat, geoLon``; one row per query) plays
that part through equi-joins: a location resolves only when it equals a
gazetteer query exactly.  Counts are always aggregated before any lookup, so
each join sees one row per distinct location, never one per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletalk.functions.text import clean_location, or_placeholder
from tabletalk.operators.ranking import count_order, top_k, top_k_ranked


def clean_locations(accounts: DataFrame) -> DataFrame:
    """Each account row with location and display name as the reports read them."""
    loc = clean_location(F.col("location"))
    return accounts.select("twitterID", "screenName", or_placeholder(F.col("userName")).alias("userName"),
                           "userType", loc.alias("location"), (F.length(loc) > 0).alias("has_location"))


def located_accounts(accounts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Account rows with a non-empty cleaned location (``*keep``, ``location``)."""
    loc = clean_location(F.col("location"))
    return accounts.select(*(keep or []), loc.alias("location")).filter(F.length("location") > 0)


def location_counts(accounts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Account rows per cleaned, non-empty location (and ``keys``)."""
    keys = keys or []
    return (located_accounts(accounts, keys).groupBy(*keys, "location")
            .agg(F.count(F.lit(1)).alias("count")))


def _lookup(gazetteer: DataFrame, prefix: str) -> DataFrame:
    return gazetteer.select(F.col("query").alias(f"{prefix}_query"),
                            F.col("address").alias(f"{prefix}_address"),
                            F.col("geoLat").alias(f"{prefix}_lat"), F.col("geoLon").alias(f"{prefix}_lon"))


def resolve_locations(counts: DataFrame, gazetteer: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Replace each location by its gazetteer address and merge the counts.

    Columns: *keys, location, count, resolved (some merged spelling was a hit).
    """
    keys = keys or []
    g = _lookup(gazetteer, "r")
    hit = counts.join(g, counts["location"] == g["r_query"], "left")
    return (hit.groupBy(*keys, F.coalesce("r_address", "location").alias("location"))
            .agg(F.sum("count").alias("count"), F.max(F.col("r_query").isNotNull()).alias("resolved")))


def attach_coordinates(counts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Look each name up again: a hit gives the final name and coordinates, a miss
    keeps the name with 0.0, 0.0.  Nothing is re-summed afterwards."""
    g = _lookup(gazetteer, "c")
    hit = counts.join(g, counts["location"] == g["c_query"], "left")
    return hit.select(*[c for c in counts.columns if c not in ("location",)],
                      F.coalesce("c_address", "location").alias("location"),
                      F.coalesce("c_lat", F.lit(0.0)).alias("geoLat"),
                      F.coalesce("c_lon", F.lit(0.0)).alias("geoLon"))


def top_locations(accounts: DataFrame, gazetteer: DataFrame, candidates: int | None = None,
                  k: int = 25) -> DataFrame:
    """The k most common locations after resolving, with coordinates, in rank order.

    All locations are resolved by default; with ``candidates`` set, only that many
    raw ones (by count) are, as under a geocoding quota.
    Columns: location, count, geoLat, geoLon, rank_no.
    """
    counts = location_counts(accounts)
    if candidates is not None:
        counts = top_k(counts, count_order("location"), candidates)
    merged = resolve_locations(counts, gazetteer).drop("resolved")
    ranked = top_k_ranked(merged, count_order("location"), k, "rank_no")
    out = attach_coordinates(ranked, gazetteer)
    return out.select("location", "count", "geoLat", "geoLon", "rank_no").orderBy("rank_no")


def top_locations_document(top: DataFrame) -> DataFrame:
    """Fold ranked top locations into one ``{"results": [{location, count}, ...]}`` text."""
    items = F.array_sort(F.collect_list(F.struct("rank_no", "location", "count")))
    results = F.transform(items, lambda x: F.struct(x["location"].alias("location"), x["count"].alias("count")))
    return top.agg(F.to_json(F.struct(results.alias("results"))).alias("document"))


def unresolved_locations(accounts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Cleaned locations no gazetteer query matches, with their account rows."""
    counts = location_counts(accounts)
    return counts.join(gazetteer.select(F.col("query").alias("location")), "location", "left_anti")


def gazetteer_coverage(accounts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per userType: located rows, resolved rows, distinct and resolved locations."""
    counts = location_counts(accounts, ["userType"])
    q = gazetteer.select(F.col("query").alias("_q"))
    flagged = counts.join(q, counts["location"] == q["_q"], "left").withColumn("_hit", F.col("_q").isNotNull())
    return flagged.groupBy("userType").agg(
        F.sum("count").alias("located_rows"),
        F.sum(F.when(F.col("_hit"), F.col("count")).otherwise(0)).cast("long").alias("resolved_rows"),
        F.count(F.lit(1)).alias("distinct_locations"),
        F.sum(F.col("_hit").cast("long")).alias("resolved_locations"))


def top_locations_per_category(accounts: DataFrame, gazetteer: DataFrame, k: int = 10) -> DataFrame:
    """Per userType, the k most common resolved locations (no cap, no second lookup)."""
    resolved = resolve_locations(location_counts(accounts, ["userType"]), gazetteer, ["userType"])
    ranked = top_k_ranked(resolved, count_order("location"), k, "rank_no", ["userType"])
    return ranked.select("userType", F.col("rank_no").cast("int"), "location", "count")


def location_engagement(posts: DataFrame, accounts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per resolved author location: authors, their joined posts and mean engagement.

    Authors join posts by handle.  Posts are first reduced to one row per handle
    (count and summed engagement), accounts to one row per (handle, resolved
    location) with a multiplicity, so the join pairs small tables; repeated
    account rows multiply posts as an inner join would.
    """
    from tabletalk.operators.authors import handle_totals

    g = _lookup(gazetteer, "r")
    located = located_accounts(accounts, ["screenName"])
    resolved = (located.join(g, located["location"] == g["r_query"], "left")
                .groupBy("screenName", F.coalesce("r_address", "location").alias("location"))
                .agg(F.count(F.lit(1)).alias("_m")))
    per_handle = handle_totals(posts)
    joined = per_handle.join(resolved, per_handle["userName"] == resolved["screenName"], "inner")
    return (joined.groupBy("location")
            .agg(F.countDistinct("screenName").alias("authors"),
                 F.sum(F.col("_posts") * F.col("_m")).alias("posts"),
                 (F.sum(F.col("_total") * F.col("_m")) / F.sum(F.col("_posts") * F.col("_m"))).alias("averageLR")))


# Characters that separate several places in one free text.
PLACE_SEPARATORS = "[|/;\u00b7]"


def folded(place: Column) -> Column:
    """A place text without differences in case and spacing."""
    one_space = F.regexp_replace(F.lower(place), r"[\x00-\x20]+", " ")
    return F.btrim(F.regexp_replace(one_space, " ?, ?", ","))


def resolve_free_text(counts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find a gazetteer row for every location (``location``, ``count``), as a geocoder would.

    A location is tried as it is (``exact``), then folded (``loose``), then piece by piece from
    the left where it names several places (``part``); ``matched`` tells which try succeeded,
    or ``none``, which keeps the location with coordinates 0.0.  All tries are keys of one
    join, and the first that hits wins; where several spellings fold alike, the smallest does.
    """
    row = F.struct("query", "address", "geoLat", "geoLon").alias("hit")
    exact = gazetteer.select(F.lit(True).alias("as_is"), F.col("query").alias("key"), row)
    loose = gazetteer.select(F.lit(False).alias("as_is"), folded(F.col("query")).alias("key"), row)
    keys = exact.union(loose).groupBy("as_is", "key").agg(F.min("hit").alias("hit"))

    def attempt(order: Column | int, matched: str, as_is: bool, key: Column) -> Column:
        return F.struct((F.lit(order) if isinstance(order, int) else order).alias("order"), F.lit(matched).alias("matched"),
                        F.lit(as_is).alias("as_is"), key.alias("key"))

    pieces = F.transform(F.split("location", PLACE_SEPARATORS, -1), lambda p, i: attempt(i + 2, "part", False, folded(p)))
    tries = F.concat(F.array(attempt(0, "exact", True, F.col("location")), attempt(1, "loose", False, folded(F.col("location")))),
                     F.filter(pieces, lambda p: p["key"] != ""))
    hits = counts.select("location", "count", F.explode(tries).alias("t")).select("location", "count", "t.*").join(
        keys, ["as_is", "key"], "left")
    best = hits.groupBy("location", "count").agg(F.min(F.when(
        F.col("hit").isNotNull(), F.struct("order", "matched", "hit"))).alias("b"))
    return best.select("location", "count", F.coalesce("b.matched", F.lit("none")).alias("matched"),
                       F.coalesce("b.hit.address", "location").alias("address"),
                       F.coalesce("b.hit.geoLat", F.lit(0.0)).alias("geoLat"),
                       F.coalesce("b.hit.geoLon", F.lit(0.0)).alias("geoLon"))
