"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletalk.session import new_run_folder

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WORD_SEPARATORS = " \t\n\x0b\f\r"


def materialise(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored rows.

    Later steps read the files instead of recomputing, also after an executor is lost,
    and the planner knows their size, so it broadcasts them only when they are small.
    """
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \x09-\x0D]+"))


def count_kind(spans: Column, kind: int) -> Column:
    """How many of an array of spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that is kept for evaluation; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def is_learnable(doc_id: Column) -> Column:
    """True for rows whose labels a model may learn from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(False))


def label_counts(df: DataFrame, label: str) -> dict:
    """Rows per non-null label value; labels are a small set of class names."""
    return {row[0]: row[1] for row in df.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}


def bounded_sample(df: DataFrame, label: str, key: str, counts: dict, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if there are fewer), chosen by a hash of ``key``."""
    if not counts:
        return df.filter(F.lit(False))
    steps = 1 << 20
    cut = F.coalesce(*[F.when(F.col(label) == value, F.lit(min(steps, steps * per_label // n + 1)))
                       for value, n in sorted(counts.items(), key=lambda x: str(x[0]))])
    return df.filter(F.pmod(F.xxhash64(key), F.lit(steps)) < cut)


def labelled_sample(spark: SparkSession, texts: DataFrame, labels: DataFrame, label: str,
                    per_label: int) -> tuple[dict, DataFrame]:
    """Rows per value of ``label``, and the texts of about ``per_label`` of each.

    The sample is drawn from ``labels`` (``doc_id`` and the label) before any text is read.
    Its size is bounded by ``per_label``, so it is sent to the texts, which are never shuffled.
    """
    labels = materialise(spark, labels.select("doc_id", label).filter(F.col(label).isNotNull()), "labels")
    counts = label_counts(labels, label)
    chosen = F.broadcast(bounded_sample(labels, label, "doc_id", counts, per_label))
    return counts, materialise(spark, texts.select("doc_id", "text").join(chosen, "doc_id"), "labelled-sample")


def attach(rows: DataFrame, values: DataFrame, key: str, size: str, heavy: int = 512) -> DataFrame:
    """Left-join ``values`` (one row per ``key``, null included) to ``rows`` without hot keys.

    ``size`` is the column of ``values`` that says how many rows have the key.  Keys with more
    than one in ``heavy`` of all rows, which are fewer than ``heavy``, are broadcast; the rows
    that they serve are then dealt out evenly, and only the others meet in a shuffle.
    """
    columns = [c for c in values.columns if c != key]
    value = F.struct(*columns)
    total = values.agg(F.sum(size)).first()[0] or 0
    frequent = F.col(size) * heavy > total
    found = rows.join(F.broadcast(values.filter(frequent).select(F.col(key).alias("_k"), value.alias("_hot"))),
                      F.col(key).eqNullSafe(F.col("_k")), "left").drop("_k")
    rest = values.filter(~frequent).select(F.col(key).alias("_k"), F.lit(0).alias("_part"), value.alias("_cold"))
    part = F.when(F.col("_hot").isNotNull(), 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20))).otherwise(0)
    joined = found.join(rest, F.col(key).eqNullSafe(F.col("_k")) & (part == F.col("_part")), "left")
    return joined.select(*rows.columns, *[F.coalesce(F.col(f"_hot.{c}"), F.col(f"_cold.{c}")).alias(c) for c in columns])
