"""tabletalk: Spark-native analytics over a board-game community's posts and accounts.

The package turns raw JSON-lines feeds of posts and account profiles into typed
DataFrames, sets malformed lines aside, and answers reports about authors,
hashtags, locations and mentions.  Every operator is a DataFrame transformation
built from Spark SQL built-ins, so Catalyst prunes columns, pushes filters into
the Parquet scan, and adaptive execution sizes joins and shuffles at run time.

Layout:
    functions/  column expressions (dates, text cleaning, engagement, matching)
    sources/    table readers, feed parsers with quarantine, stored-reply decoders
    operators/  filters, joins, aggregates, rankings and per-domain building blocks
    plans/      the reports and batch jobs composed from operators, plus sinks
    streaming/  Structured Streaming versions of ingestion and running reports
"""

from tabletalk.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
