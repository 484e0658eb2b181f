"""Report sinks: JSON-lines folders keyed by report parameters.

A report is written as one JSON object per row, with null fields kept as
``null``, into its own leaf folder, which the write replaces as a whole.
Sibling folders (other parameter sets) are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Characters escaped in a path segment: separators, drive/scheme colon, the
# escape character itself, and the glob characters of Hadoop file systems.
_ESCAPED = "%/\\:*?[]{}"


def escape_segment(value: str) -> str:
    """One safe path segment: listed characters become %XX; '', '.' and '..' are refused."""
    if value in ("", ".", ".."):
        raise ValueError(f"not a usable path segment: {value!r}")
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def _day_text(value: str | dt.date) -> str:
    return value.strftime("%Y.%m.%d") if isinstance(value, dt.date) else value


def term_slug(term: str) -> str:
    """The term lower-cased with each space as '_'."""
    return term.lower().replace(" ", "_")


def report_path(root: str, report: str, *segments: str | int | dt.date) -> str:
    """``root/report/seg1/seg2/...`` with every segment escaped."""
    parts = [escape_segment(str(_day_text(s))) for s in segments]
    return "/".join([root.rstrip("/"), escape_segment(report), *parts])


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with ``df`` as JSON lines (nulls written)."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
