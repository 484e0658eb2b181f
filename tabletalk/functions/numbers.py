"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def engagement(likes: str = "favoriteCount", shares: str = "retweetCount") -> Column:
    """Likes plus shares in 64-bit arithmetic, so 2147483647 + 1 does not wrap."""
    return F.col(likes).cast("long") + F.col(shares).cast("long")
