"""Rejected feed lines that are only written loosely.  All lines are made up and spoiled for the test."""

import itertools
import json
from tabletalk.schemas import POST_FIELDS
from tabletalk.sources.feeds import recover_post_lines

POST = {"statusID": 690000000000000001, "userID": 2, "userName": "ann", "retweetCount": -3, "favoriteCount": 7,
        "filteredText": "a\tb \\ \"c\"", "geoLat": 0.5, "geoLon": 0, "createdDate": "2016.08.05 01:02:03 -0500", "hashTags": ["A\tB"]}
FORMS = {
    "key": lambda s: s.replace('"statusID":', "statusID:").replace('"geoLat":', "geoLat:"),
    "tab": lambda s: s.replace("\\t", "\t"),
    "quoted": lambda s: s.replace("690000000000000001", '"690000000000000001"').replace("-3", '"-3"'),
    "fraction": lambda s: s.replace(": 7", ": 7.9").replace(":7", ":7.9"),
    "date": lambda s: s.replace("2016.08.05 01:02:03", "2016.8.05 1:2:03"),
}


def test_every_mix_of_forms_is_recovered(spark):
    good = json.dumps(POST)
    mixes = [m for n in range(6) for m in itertools.combinations(sorted(FORMS), n)]
    lines = []
    for mix in mixes:
        line = good
        for form in mix:
            line = FORMS[form](line)
        lines.append((line, list(mix)))
    found = recover_post_lines(spark.createDataFrame(lines, "line string, want array<string>")).collect()
    assert len(found) == len(mixes) - 1  # all but the regular line
    for row in found:
        assert row.mended == row.want
        assert {f: row[f] for f in POST_FIELDS} == POST


def test_lost_or_distorted_data_stays_rejected(spark):
    good = json.dumps(POST)
    spoiled = [good[:-9], f"[{good}]", good + "x", good.replace("-3", "1e3"), good.replace("2,", "2.5,", 1), good.replace("-3", '"3.5"'),
               good.replace("-3", "99999999999"), good.replace("08.05", "2.30"), good.replace('"ann"', "null"),
               good.replace('["A\\tB"]', "[null]"), good.replace('"userID": 2, ', ""), good.replace("\\t", "\x01"), "", None]
    assert recover_post_lines(spark.createDataFrame([(s,) for s in spoiled], "line string")).count() == 0
