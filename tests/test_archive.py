"""Keeping stored tables current: whole versions, reruns and stopped runs."""

import pytest

from tabletalk.operators import archive
from tabletalk.schemas import ACCOUNT_SCHEMA
from tabletalk.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


@pytest.fixture()
def small(spark, data_dir):
    return {t: read_table(spark, f"{data_dir}/sf0.001", t) for t in (
        "posts", "status_lines", "gamer_accounts", "profile_lines", "lookup_replies")}


def test_account_changes(spark):
    def account(i, place, likes=1):
        return i, "n", "h", likes, 1, 1, "OTHER", place

    old = spark.createDataFrame([account(1, "b"), account(1, "a", 2), account(2, "x"), account(3, "y")], ACCOUNT_SCHEMA)
    new = spark.createDataFrame([account(1, "c", 2), account(2, "x"), account(4, "z")], ACCOUNT_SCHEMA)
    assert {(r.twitterID, r.field, tuple(r.old_values), r.new_value) for r in archive.account_changes(old, new).collect()} == {
        (1, "location", ("a", "b"), "c"), (3, "twitterID", ("3",), None), (4, "twitterID", (), "4")}
    assert {(r.twitterID, r.location) for r in archive.updated_accounts(old, new).collect()} == {
        (1, "c"), (2, "x"), (3, "y"), (4, "z")}
