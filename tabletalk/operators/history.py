"""Join events to the version of something that was valid at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 30


def _period(instant: Column) -> Column:
    return F.floor(F.unix_micros(instant) / F.lit(PERIOD_DAYS * 86_400_000_000))


def valid_periods(versions: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``versions`` with ``valid_until`` (exclusive, null for the last of a key) besides ``valid_from``.

    Of several versions from the same instant, the one that comes last in ``order`` counts.
    """
    from_one_instant = Window.partitionBy(key, "valid_from").orderBy(*[F.desc(c) for c in order])
    chosen = versions.withColumn("_n", F.row_number().over(from_one_instant)).filter("_n = 1").drop("_n")
    return chosen.withColumn("valid_until", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))


def join_as_of(events: DataFrame, instant: str, versions: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left-join to each event the ``columns`` of its key's version valid at ``instant``.

    ``versions`` are those of ``valid_periods``.  Both sides meet per key and period of
    30 days, so a key with very many events is spread over tasks, and an event is compared
    only with the versions of its period.  Sizes are estimated before versions are repeated per
    period, so both sides are shuffled; a broadcast could be many times larger than it seems.
    """
    last = events.agg(F.max(_period(F.col(instant)))).first()[0]
    if last is None:
        last = 0
    until = F.coalesce(_period(F.col("valid_until")), F.lit(last))
    first = _period(F.col("valid_from"))
    spans = versions.filter(first <= last).select(
        F.col(key).alias("_key"), "valid_from", "valid_until", *[F.col(c).alias(f"_{c}") for c in columns],
        F.explode(F.sequence(first, F.least(until, F.lit(last)))).alias("_in"))
    at = F.col(instant)
    met = ((F.col(key) == F.col("_key")) & (_period(at) == F.col("_in")) & (F.col("valid_from") <= at)
           & (F.col("valid_until").isNull() | (at < F.col("valid_until"))))
    return events.join(spans.hint("merge"), met, "left").select(*events.columns, *[F.col(f"_{c}").alias(c) for c in columns])
