"""Merge deliveries into stored posts and accounts, and take withdrawn posts out again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletalk.functions.numbers import engagement
from tabletalk.functions.text import clean_location, or_placeholder
from tabletalk.operators.ranking import top_k_ranked
from tabletalk.schemas import ACCOUNT_FIELDS, POST_FIELDS


def newest_first() -> list[Column]:
    """The order in which deliveries count: the last to arrive, then by file and line."""
    return [F.desc(c) for c in ("received_at", "file_name", "line_no")]


def current_posts(archive: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per statusID: its newest delivery, else its archive row with most engagement.

    ``archive`` holds readable posts, ``delivered`` accepted feed lines.  Each task keeps one
    version per post before the shuffle, so a post delivered very often is no burden.
    """
    stored = archive.select(*POST_FIELDS, F.lit(False).alias("delivered"), F.lit(None).cast("timestamp").alias("received_at"),
                            F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"))
    fed = delivered.select(*POST_FIELDS, F.lit(True).alias("delivered"), "received_at", "file_name", "line_no")
    # The last three only settle ties, so that every run chooses the same row.
    order = [F.desc("delivered"), *newest_first(), engagement().desc(), F.desc("favoriteCount"),
             "userID", "createdDate", "filteredText"]
    return top_k_ranked(stored.unionByName(fed), order, 1, "_rank", ["statusID"]).select(*POST_FIELDS)


def cleaned_accounts(accounts: DataFrame) -> DataFrame:
    """The eight account fields with display name and location as the reports read them."""
    return accounts.select(*ACCOUNT_FIELDS).withColumns({
        "userName": or_placeholder(F.col("userName")), "location": clean_location(F.col("location"))})


def newest_accounts(delivered: DataFrame) -> DataFrame:
    """One row per twitterID of accepted export lines: the newest."""
    return cleaned_accounts(top_k_ranked(delivered, newest_first(), 1, "_rank", ["twitterID"]))


def updated_accounts(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """``stored`` with all rows of an exported id replaced by its new version."""
    kept = stored.join(newest.select("twitterID"), "twitterID", "left_anti")
    return kept.select(*ACCOUNT_FIELDS).unionByName(newest.select(*ACCOUNT_FIELDS))


def _field_values(accounts: DataFrame, value: str) -> DataFrame:
    """One row per account row and field, the value as text."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias(value)) for f in ACCOUNT_FIELDS])
    return accounts.select("twitterID", F.explode(fields).alias("f")).select("twitterID", "f.*")


def account_changes(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """What ``newest`` changes: twitterID, field, old_values (distinct, ascending), new_value.

    An id on both sides has a row for each field whose new value none of its stored rows has.
    An id on one side only has a single row for the field twitterID.
    """
    old = _field_values(stored, "old").groupBy("twitterID", "field").agg(
        F.array_sort(F.collect_set("old")).alias("old_values"))
    both = old.join(_field_values(newest, "new_value"), ["twitterID", "field"], "full")
    is_id = F.col("field") == "twitterID"
    changed = F.when(F.col("old_values").isNull() | F.col("new_value").isNull(), is_id).otherwise(
        ~F.array_contains("old_values", F.col("new_value")))
    return both.filter(changed).select(
        "twitterID", "field", F.coalesce("old_values", F.array().cast("array<string>")).alias("old_values"), "new_value")


def withdrawn_posts(replies: DataFrame, parsed: Column) -> DataFrame:
    """Ids that some stored lookup reports as gone and none returns.

    ``parsed`` is the reply body as a variant, null if it is not one JSON value.  An empty
    array or an error with code 144 says that the post is gone; an array whose first element
    is the post itself, with a text, returns it; other replies say nothing.
    """
    def at(path: str, kind: str) -> Column:
        return F.try_variant_get(F.col("v"), path, kind)

    body = F.schema_of_variant("v")
    errors = F.coalesce(at("$.errors", "array<variant>"), F.array().cast("array<variant>"))
    code = lambda e: F.try_variant_get(e, "$.code", "variant")
    unknown = F.exists(errors, lambda e: F.coalesce(
        (F.schema_of_variant(code(e)) == "BIGINT") & (F.try_variant_get(e, "$.code", "bigint") == 144), F.lit(False)))
    gone = (body.startswith("ARRAY") & (F.size(at("$", "array<variant>")) == 0)) | (body.startswith("OBJECT") & unknown)
    returned = (body.startswith("ARRAY") & (F.schema_of_variant(at("$[0].id", "variant")) == "BIGINT")
                & (at("$[0].id", "bigint") == F.col("requested_id"))
                & (F.schema_of_variant(at("$[0].text", "variant")) == "STRING"))
    said = replies.select("requested_id", parsed.alias("v")).select(
        F.col("requested_id").alias("statusID"), F.coalesce(gone, F.lit(False)).alias("gone"),
        F.coalesce(returned, F.lit(False)).alias("returned"))
    return said.groupBy("statusID").agg(F.max("gone").alias("gone"), F.max("returned").alias("returned")).filter(
        "gone AND NOT returned").select("statusID")
