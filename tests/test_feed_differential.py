"""Generated feed lines: the Spark parser and the SQL statement agree on every reason.

All lines are made up for the test, most of them deliberately broken.
"""

import json

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabletalk.plans.sql_common import POST_LINES_CTE
from tabletalk.sources.feeds import parse_post_lines

BASE = {"statusID": 690000000000000001, "userID": 1000000001, "userName": "ada", "retweetCount": 2,
        "favoriteCount": 8, "filteredText": "Playing \"Orbit\" \\ Farmers", "geoLat": 0.0, "geoLon": -1.5,
        "createdDate": "2016.08.04 23:30:00 -0500", "hashTags": ["MeepleFest2016", "x"]}

BAD_VALUES = st.sampled_from([
    None, "12", 1.5, 12, -3, 2147483648, 99999999999999999999, True, [], {"a": 1}, ["a", None], [1, "b"],
    "", "2016.02.30 10:00:00 +0000", "2016.8.4 23:30:00 -0500", "2016.08.04 23:30:00 EST",
    "2016-08-04T23:30:00Z", "2016.08.04", "2016.08.04 24:00:00 +0000", 1e3, -0.5, "x\ty",
])
MUTATION = st.tuples(st.sampled_from(sorted(BASE)), st.sampled_from(["drop", "set"]), BAD_VALUES)
LINE = st.tuples(st.lists(MUTATION, max_size=3), st.sampled_from(["none", "truncate", "array", "spaces"]))
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def render(mutations, shape):
    record = dict(BASE)
    for key, how, value in mutations:
        if how == "drop":
            record.pop(key, None)
        else:
            record[key] = value
    text = json.dumps(record, ensure_ascii=False)
    if "x\ty" in text.replace("\\t", "\t"):
        text = text.replace("\\t", "\t")
    if shape == "truncate":
        text = text[: len(text) // 2]
    elif shape == "array":
        text = "[" + text + "]"
    elif shape == "spaces":
        text = "  " + text.replace(",", ", ") + " "
    return text


@SETTINGS
@given(st.lists(LINE, min_size=20, max_size=40))
def test_spark_and_sql_agree_on_reasons(spark, specs):
    lines = [render(m, s) for m, s in specs]
    rows = [("f", i + 1, None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string")
    got = {r.line_no: r.reason for r in parse_post_lines(df).select("line_no", "reason").collect()}
    con = duckdb.connect()
    status_lines = pd.DataFrame(rows, columns=["file_name", "line_no", "received_at", "line"])
    con.register("status_lines", status_lines)
    want = dict(con.execute("WITH " + POST_LINES_CTE + " SELECT line_no, reason FROM post_lines").fetchall())
    assert got == want, [(lines[i - 1], got[i], want[i]) for i in got if got[i] != want[i]][:3]


ACCOUNT = {"twitterID": 1000000001, "userName": "Ada", "screenName": "ada", "followersCount": 9,
           "friendsCount": 1, "statusesCount": 2, "userType": "DESIGNER", "location": " London, UK\t"}
ACCOUNT_MUTATION = st.tuples(st.sampled_from(sorted(ACCOUNT)), st.sampled_from(["drop", "set"]), BAD_VALUES)
ACCOUNT_LINE = st.tuples(st.lists(ACCOUNT_MUTATION, max_size=3),
                         st.sampled_from(["none", "truncate", "array", "spaces"]))


@SETTINGS
@given(st.lists(ACCOUNT_LINE, min_size=20, max_size=40))
def test_spark_and_sql_agree_on_account_reasons(spark, specs):
    from tabletalk.plans.sql_common import ACCOUNT_LINES_CTE
    from tabletalk.sources.feeds import parse_account_lines

    lines = []
    for mutations, shape in specs:
        record = dict(ACCOUNT)
        for key, how, value in mutations:
            if how == "drop":
                record.pop(key, None)
            else:
                record[key] = value
        text = json.dumps(record, ensure_ascii=False)
        if shape == "truncate":
            text = text[: len(text) // 2]
        elif shape == "array":
            text = "[" + text + "]"
        elif shape == "spaces":
            text = "  " + text.replace(",", ", ") + " "
        lines.append(text)
    rows = [("f", i + 1, None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string")
    got = {r.line_no: r.reason for r in parse_account_lines(df).select("line_no", "reason").collect()}
    con = duckdb.connect()
    con.register("profile_lines", pd.DataFrame(rows, columns=["file_name", "line_no", "received_at", "line"]))
    want = dict(con.execute("WITH " + ACCOUNT_LINES_CTE + " SELECT line_no, reason FROM account_lines").fetchall())
    assert got == want, [(lines[i - 1], got[i], want[i]) for i in got if got[i] != want[i]][:3]
