"""Decode stored replies of the geocoder and of the post-lookup service.

Nothing here calls a service.  Stored replies are decoded in bulk into two
lookup tables: a gazetteer (query -> address and coordinates) and post texts
(statusID -> full text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kind(v):
    return F.schema_of_variant(v)


def _is_number(kind):
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def parsed_body(body):
    """The body as a variant if it is one complete JSON value, else null.

    The parser ignores text after the first value, so the body is parsed inside an
    object whose last field is only reached when nothing follows the body.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"complete":true}')))
    return F.when(F.try_variant_get(whole, "$.complete", "boolean"), F.try_variant_get(whole, "$.body", "variant"))


def build_gazetteer(replies: DataFrame) -> DataFrame:
    """Gazetteer rows from ``(query, body)`` geocoder replies.

    A reply counts when its status is OK in any case and its first result has a
    string ``formatted_address`` and numeric ``geometry.location.lat``/``lng``.
    One row per query; every produced address that is not itself a usable query
    also gets an ``address -> address`` row so a second lookup by name hits.
    """
    v = parsed_body(F.col("body"))
    first = F.try_variant_get(v, "$.results[0]", "variant")
    address = F.try_variant_get(first, "$.formatted_address", "variant")
    lat = F.try_variant_get(first, "$.geometry.location.lat", "variant")
    lng = F.try_variant_get(first, "$.geometry.location.lng", "variant")
    status = F.try_variant_get(v, "$.status", "variant")
    usable = ((_kind(status) == "STRING") & (F.upper(F.try_variant_get(status, "$", "string")) == "OK")
              & (_kind(address) == "STRING") & _is_number(_kind(lat)) & _is_number(_kind(lng)))
    decoded = (replies.select(
        "query",
        F.when(usable, F.struct(F.try_variant_get(address, "$", "string").alias("address"),
                                F.try_variant_get(lat, "$", "double").alias("geoLat"),
                                F.try_variant_get(lng, "$", "double").alias("geoLon"))).alias("hit"))
        .filter(F.col("hit").isNotNull()))
    by_query = decoded.groupBy("query").agg(F.min("hit").alias("hit")).select("query", "hit.*")
    self_rows = (by_query.groupBy("address").agg(F.min(F.struct("geoLat", "geoLon")).alias("c"))
                 .join(by_query.select(F.col("query").alias("address")), "address", "left_anti")
                 .select(F.col("address").alias("query"), "address", "c.geoLat", "c.geoLon"))
    return by_query.unionByName(self_rows)


def build_status_texts(replies: DataFrame) -> DataFrame:
    """``(statusID, statusText)`` from stored lookup replies.

    A reply counts when its body is a JSON array whose first element is an
    object with an integer ``id`` and a string ``text``.  Error objects, a lone
    post object, empty arrays, truncated JSON and HTML give nothing.  One row per
    id; when replies disagree the smallest text is kept.
    """
    v = parsed_body(F.col("body"))
    first = F.try_variant_get(v, "$[0]", "variant")
    pid = F.try_variant_get(first, "$.id", "variant")
    text = F.try_variant_get(first, "$.text", "variant")
    usable = (_kind(pid) == "BIGINT") & (_kind(text) == "STRING")
    return (replies.select(F.when(usable, F.try_variant_get(pid, "$", "bigint")).alias("statusID"),
                           F.when(usable, F.try_variant_get(text, "$", "string")).alias("statusText"))
            .filter(F.col("statusID").isNotNull())
            .groupBy("statusID").agg(F.min("statusText").alias("statusText")))
