"""Top-k helpers.

Global top-k uses ``orderBy().limit()``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those meet in one task.  Per-group top-k uses ``row_number`` with a filter,
which Spark plans with ``WindowGroupLimit`` so partitions are cut to k rows per
group before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_order(key: str, count: str = "count") -> list[Column]:
    """Count descending, then key ignoring case, then the key itself."""
    return [F.col(count).desc(), F.lower(F.col(key)).asc(), F.col(key).asc()]


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """The first k rows in ``order`` (all rows when k is None), left sorted."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def top_k_ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank_no",
                 partition_by: list[str] | None = None) -> DataFrame:
    """At most k rows per group with a 1-based rank; ties never extend the list.

    Without groups the window would gather all rows in one task, so they are cut to k first.
    """
    if not partition_by:
        df = top_k(df, order, k)
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
