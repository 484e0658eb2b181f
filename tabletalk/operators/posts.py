"""Which posts count, their dates, and the filters the reports apply to them.

A stored post *counts* when all ten fields are present, no tag is null and its
date text is strict (see ``functions.dates``).  Rows that fail are kept out of
every report but remain visible to the data-quality operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletalk.functions.dates import created_at, day_parts, local_day, parse_day, text_day_bounds
from tabletalk.functions.numbers import engagement
from tabletalk.functions.text import mentions_term
from tabletalk.schemas import POST_FIELDS


def no_null_tag(tags: str = "hashTags") -> Column:
    """No element of the tag array is null."""
    return F.forall(tags, lambda t: t.isNotNull())


def is_counted() -> Column:
    """Row-level test: ten non-null fields, no null tag, strict date text."""
    cond = F.lit(True)
    for f in POST_FIELDS:
        cond = cond & F.col(f).isNotNull()
    return cond & no_null_tag() & created_at(F.col("createdDate")).isNotNull()


def counted_posts(posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Counted posts with ``createdAt`` (instant) and ``createdDay`` (date in ``tz``)."""
    return (posts.filter(is_counted())
            .withColumn("createdAt", created_at(F.col("createdDate")))
            .withColumn("createdDay", local_day(F.col("createdAt"), tz)))


def with_day_parts(df: DataFrame, day_col: str = "createdDay") -> DataFrame:
    """Add ``shortDate``, ``year``, ``month`` and ``day`` of a date column."""
    return df.withColumns(day_parts(F.col(day_col)))


def with_engagement(df: DataFrame, name: str = "engagement") -> DataFrame:
    return df.withColumn(name, engagement())


def date_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validated inclusive bounds; malformed text raises, a reversed range is allowed."""
    return parse_day(start), parse_day(end)


def _within(start: dt.date, end: dt.date, margin: int = 0) -> Column:
    """``createdDay`` lies in [start, end], widened by ``margin`` days on either side."""
    # Cast from text: years before 1000 cannot be passed as date literals.
    first, last = (F.lit(day.isoformat()).cast("date") for day in (start, end))
    return F.col("createdDay").between(F.date_sub(first, margin), F.date_add(last, margin))


def counted_posts_in_range(posts: DataFrame, start: str | dt.date, end: str | dt.date,
                           tz: str = "UTC") -> DataFrame:
    """Counted posts whose day in ``tz`` lies in ``[start, end]``.

    Besides the exact test on the derived day, the raw date text is bounded by a
    two-day margin; that conjunct is a plain string range on a stored column, so
    it reaches the Parquet scan as a pushed filter and lets row groups be skipped.
    """
    lo, hi = date_range(start, end)
    text_lo, text_hi = text_day_bounds(lo, hi)
    pre = posts.filter((F.col("createdDate") >= text_lo) & (F.col("createdDate") < text_hi))
    return counted_posts(pre, tz).filter(_within(lo, hi))


def posts_in_range(posts: DataFrame, start: str | dt.date, end: str | dt.date, tz: str = "UTC",
                   validated: bool = False) -> DataFrame:
    """Counted posts of ``[start, end]`` (day in ``tz``).

    ``validated`` says the input is already an ingested posts table: every row
    valid, with ``createdAt`` and the UTC ``createdDay`` (its partition column).
    Then no column is read just to be checked, and a UTC range is a partition
    filter, so only the columns a report uses and the days in range are read.
    """
    if not validated:
        return counted_posts_in_range(posts, start, end, tz)
    lo, hi = date_range(start, end)
    if tz != "UTC":
        # A day in any zone is within one day of the stored UTC day, which prunes partitions.
        posts = posts.filter(_within(lo, hi, margin=1)).withColumn("createdDay", local_day(F.col("createdAt"), tz))
    return posts.filter(_within(lo, hi))


def has_hashtag(tag: str) -> Column:
    """Some whole tag equals ``tag`` after lower-casing both; '#' is not stripped."""
    wanted = F.lower(F.lit(tag))
    return F.exists("hashTags", lambda t: F.lower(t) == wanted)


def mentions(posts: DataFrame, term: str) -> DataFrame:
    """Posts whose lower-cased text contains the lower-cased term (wildcards kept)."""
    return posts.filter(mentions_term(F.col("filteredText"), term))


def distinct_lower_tags(col: str = "hashTags") -> Column:
    """The set of a post's tags, lower-cased."""
    return F.array_distinct(F.transform(col, lambda t: F.lower(t)))
