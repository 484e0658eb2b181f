"""Decoding stored service replies.  The reply bodies are made up for the test."""

from tabletalk.sources.replies import build_gazetteer, build_status_texts


def gaz(spark, rows):
    return {tuple(r) for r in build_gazetteer(spark.createDataFrame(rows, "query string, body string")).collect()}


def texts(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "requested_id long, body string")
    return {tuple(r) for r in build_status_texts(df).collect()}


def result(address, lat, lng):
    return ('{"formatted_address": "%s", "geometry": {"location": {"lat": %s, "lng": %s}}}'
            % (address, lat, lng))


def test_first_result_and_own_address_row(spark):
    body = '{"status": "ok", "results": [%s, %s]}' % (result("London, UK", 51.5, -0.13),
                                                       result("London, Ontario", 43.0, -81.2))
    assert gaz(spark, [("london", body)]) == {("london", "London, UK", 51.5, -0.13),
                                               ("London, UK", "London, UK", 51.5, -0.13)}


def test_unusable_replies_give_nothing(spark):
    bodies = ['{"status": "ZERO_RESULTS", "results": []}',
              '{"status": "OVER_QUERY_LIMIT", "results": [%s]}' % result("X", 1, 2),
              '{"status": "OK", "results": []}',
              '{"status": "OK", "results": [{"formatted_address": "X"}]}',
              '{"status": "OK", "results": [%s' % result("X", 1, 2),
              '<html><body>502 Bad Gateway</body></html>']
    assert gaz(spark, [(f"q{i}", b) for i, b in enumerate(bodies)]) == set()


def test_address_that_is_a_query_gets_no_extra_row(spark):
    rows = [("Paris", '{"status":"OK","results":[%s]}' % result("Paris, France", 48.86, 2.35)),
            ("Paris, France", '{"status":"OK","results":[%s]}' % result("Paris, France", 48.0, 2.0))]
    assert gaz(spark, rows) == {("Paris", "Paris, France", 48.86, 2.35),
                                ("Paris, France", "Paris, France", 48.0, 2.0)}


def test_status_texts(spark):
    assert texts(spark, ['[{"id":1,"text":"t"}]']) == {(1, "t")}
    assert texts(spark, ['{"errors":[]}', '{"error":"no"}', '[]', '<html>', '{"id":1,"text":"t"}',
                         '[{"id":1,"text":"t"}', '[{"id":"1","text":"t"}]']) == set()
