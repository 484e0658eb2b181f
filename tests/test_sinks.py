import pathlib

import pytest

from tabletalk.plans.sinks import (escape_segment, read_json_lines, report_path, term_slug,
                                   write_json_lines)

SCHEMA = "location string, count bigint"


def test_escape_segment():
    assert escape_segment("GenCon2016") == "GenCon2016"
    assert escape_segment("../x") == "..%2Fx"
    assert escape_segment("a:b%c*d?[e]{f}\\g") == "a%3Ab%25c%2Ad%3F%5Be%5D%7Bf%7D%5Cg"
    for bad in ("", ".", ".."):
        with pytest.raises(ValueError):
            escape_segment(bad)


def test_report_path_stays_inside_root():
    path = report_path("/out", "query4", "../x", "2016.01.01", "2016.10.31")
    assert path == "/out/query4/..%2Fx/2016.01.01/2016.10.31"
    assert term_slug("Terraforming Mars") == "terraforming_mars"


def test_rerun_replaces_only_its_folder(spark, scratch):
    first = report_path(scratch, "query1", "a")
    sibling = report_path(scratch, "query1", "b")
    write_json_lines(spark.createDataFrame([("x", 1)], SCHEMA), first)
    write_json_lines(spark.createDataFrame([("y", 2)], SCHEMA), sibling)
    write_json_lines(spark.createDataFrame([], SCHEMA), first)
    assert read_json_lines(spark, first, SCHEMA).count() == 0
    assert [tuple(r) for r in read_json_lines(spark, sibling, SCHEMA).collect()] == [("y", 2)]


def test_nulls_and_quotes_survive(spark, scratch):
    # a made-up location holding a quote, a backslash and a newline
    rows = [('Town "A"\\\n', None), (None, 3)]
    write_json_lines(spark.createDataFrame(rows, SCHEMA), scratch + "/r")
    text = "".join(p.read_text() for p in pathlib.Path(scratch, "r").glob("part-*.json"))
    assert '"count":null' in text
    back = {tuple(r) for r in read_json_lines(spark, scratch + "/r", SCHEMA).collect()}
    assert back == set(rows)
