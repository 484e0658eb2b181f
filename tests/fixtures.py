"""Small hand-made inputs with known answers.

Accounts, posts and gazetteer rows here are made up for the tests: a handful
of authors whose posts exercise trimming, case, offsets, wildcards and ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletalk.schemas import ACCOUNT_SCHEMA, GAZETTEER_SCHEMA, POST_SCHEMA

ACCOUNTS = [
    (1, "Ada", "ada", 9, 1, 2, "DESIGNER", "London, UK"),
    (2, "Ben", "ben", 9, 1, 1, "DESIGNER", " london\t"),
    (3, "Cy Games", "cygames", 9, 1, 1, "PUBLISHER", "London, UK"),
    (4, "Dee", "dee", 9, 1, 0, "REVIEWER", "  "),
    (5, None, "expo", 9, 1, 1, "CONVENTION", None),
    (6, "Flo", "flo", 9, 1, 1, "COMMUNITY", "atlantis"),
    (7, "Gus", "gus", 9, 1, 1, "OTHER", "Paris"),
]

POSTS = [
    (101, 1, "ada", 2, 8, "Playing Terraforming Mars", 0.0, 0.0, "2016.08.04 10:00:00 +0000", ["GenCon2016", "boardgames"]),
    (102, 1, "ada", 0, 5, "TERRAFORMING MARS again", 0.0, 0.0, "2016.08.04 23:30:00 -0500", ["gencon2016", "GenCon2016"]),
    (103, 2, "Ben", 50, 50, "terraforming mars review", 0.0, 0.0, "2016.08.05 01:00:00 +0000", ["GenCon2016"]),
    (104, 3, "cygames", 1, 1, "100% fun", 0.0, 0.0, "2016.01.01 00:00:00 +0000", ["boardgames", "boardgames"]),
    (105, 5, "expo", 3, 0, "100 tables", 0.0, 0.0, "2016.10.31 23:59:59 +0000", []),
    (106, 6, "flo", 9, 9, "it's late", 0.0, 0.0, "2016.11.01 00:00:00 +0000", ["GenCon2016"]),
    (107, 7, "gus", 4, 4, "hello", 0.0, 0.0, "2016.08.04 12:00:00 +0000", ["GENCON2016"]),
    (108, 99, "ghost", 1, 0, "no author", 0.0, 0.0, "2016.08.04 13:00:00 +0000", ["GenCon2016"]),
]

GAZETTEER = [
    ("London, UK", "London, UK", 51.5, -0.13),
    ("london", "London, UK", 51.5, -0.13),
    ("Paris", "Paris, France", 48.86, 2.35),
    ("Paris, France", "Paris, France", 48.86, 2.35),
]


def accounts(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else ACCOUNTS, ACCOUNT_SCHEMA)


def posts(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else POSTS, POST_SCHEMA)


def gazetteer(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else GAZETTEER, GAZETTEER_SCHEMA)
