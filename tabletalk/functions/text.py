"""Text expressions: location cleaning, placeholders, term matching, embed links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabletalk.schemas import EMBED_PREFIX, EMBED_STATUS, NOT_PARSEABLE

# Characters up to U+0020 (space and the control characters) at either end.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def or_placeholder(c: Column) -> Column:
    """A missing value reads as the placeholder text."""
    return F.coalesce(c, F.lit(NOT_PARSEABLE))


def clean_location(c: Column) -> Column:
    """Location as the reports read it: placeholder when missing, else the text with
    every character up to U+0020 removed from both ends (inner text untouched)."""
    return F.when(c.isNull(), F.lit(NOT_PARSEABLE)).otherwise(F.regexp_replace(c, _EDGE_CONTROL, ""))


def like_term(term: str) -> Column:
    """LIKE pattern for "contains ``term``, ignoring case".

    ``%`` and ``_`` in the term keep their wildcard meaning; a backslash is
    doubled so it matches itself.  The term travels as a literal value, never as
    SQL text, so quotes cannot change the statement.
    """
    escaped = term.replace("\\", "\\\\")
    return F.concat(F.lit("%"), F.lower(F.lit(escaped)), F.lit("%"))


def mentions_term(text: Column, term: str) -> Column:
    """True when the lower-cased text contains the lower-cased term (wildcards kept)."""
    return F.like(F.lower(text), like_term(term))


def embed_url(handle: Column, status_id: Column) -> Column:
    """The embed address of a post; the handle is inserted as is."""
    return F.concat(F.lit(EMBED_PREFIX), handle, F.lit(EMBED_STATUS), status_id.cast("string"))
