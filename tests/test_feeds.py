"""Line validation of the raw feeds: accepted rows and the first failing field.

Every line below is made up for the test; several are deliberately broken.
"""

import pytest

from tabletalk.sources.feeds import (parse_account_lines, parse_post_lines, valid_accounts,
                                     valid_posts)

GOOD_POST = ('{"statusID":101,"userID":1,"userName":"ada","retweetCount":2,"favoriteCount":8,'
             '"filteredText":"Playing","geoLat":0.0,"geoLon":0.0,'
             '"createdDate":"2016.08.04 23:30:00 -0500","hashTags":["GenCon2016","x"]}')
GOOD_ACCOUNT = ('{"twitterID":1,"userName":"Ada","screenName":"ada","followersCount":9,"friendsCount":1,'
                '"statusesCount":2,"userType":"DESIGNER","location":" London, UK\\t"}')


def lines_df(spark, lines):
    return spark.createDataFrame([("f", i + 1, None, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no long, received_at timestamp, line string")


def post_reason(spark, line):
    return parse_post_lines(lines_df(spark, [line])).collect()[0].reason


def account_reason(spark, line):
    return parse_account_lines(lines_df(spark, [line])).collect()[0].reason


@pytest.mark.parametrize("line, reason", [
    (GOOD_POST, None),
    (GOOD_POST[:-5], "malformed_json"),
    ("", "malformed_json"),
    ("   ", "malformed_json"),
    ("[" + GOOD_POST + "]", "malformed_json"),
    (GOOD_POST.replace('"userName"', "userName"), "malformed_json"),
    (GOOD_POST.replace("Playing", "Play\ting"), "malformed_json"),
    (GOOD_POST.replace('"retweetCount":2', '"retweetCount":"12"'), "retweetCount"),
    (GOOD_POST.replace('"favoriteCount":8', '"favoriteCount":8.5'), "favoriteCount"),
    (GOOD_POST.replace('"favoriteCount":8', '"favoriteCount":2147483648'), "favoriteCount"),
    (GOOD_POST.replace('"statusID":101', '"statusID":"101"'), "statusID"),
    (GOOD_POST.replace('"statusID":101', '"statusID":99999999999999999999'), "statusID"),
    (GOOD_POST.replace('"geoLat":0.0,', ''), "geoLat"),
    (GOOD_POST.replace('"geoLon":0.0', '"geoLon":null'), "geoLon"),
    (GOOD_POST.replace('"x"]', 'null]'), "hashTags"),
    (GOOD_POST.replace('"x"]', '3]'), "hashTags"),
    (GOOD_POST.replace('["GenCon2016","x"]', '"GenCon2016"'), "hashTags"),
    (GOOD_POST.replace("2016.08.04 23:30:00", "2016.02.30 10:00:00"), "createdDate"),
    (GOOD_POST.replace("2016.08.04 23:30:00 -0500", "2016.8.4 23:30:00 -0500"), "createdDate"),
    (GOOD_POST.replace("-0500", "EST"), "createdDate"),
    (GOOD_POST.replace('"userName":"ada"', '"userName":true'), "userName"),
    (GOOD_POST.replace('"userName":"ada"', '"userName":{"a":1}'), "userName"),
    # createdDate is checked before the coordinates, in read order
    (GOOD_POST.replace("-0500", "EST").replace('"geoLat":0.0,', ''), "createdDate"),
    (GOOD_POST[:-1] + ',"lang":"en","source":"web"}', None),
])
def test_post_reasons(spark, line, reason):
    assert post_reason(spark, line) == reason


def test_post_fields_and_dates(spark):
    line = GOOD_POST.replace('"ada"', '"ad\\u00e9"').replace('"userID":1', '"userID":7')
    row = valid_posts(parse_post_lines(lines_df(spark, [line]))).collect()[0]
    assert row.userName == "adé" and row.userID == 7
    assert row.hashTags == ["GenCon2016", "x"]
    assert str(row.createdDay) == "2016-08-05" and row.shortDate == "2016.08.05"
    assert (row.year, row.month, row.day) == (2016, 8, 5)
    assert row.file_name == "f" and row.line_no == 1


def test_number_in_string_field_reads_as_text(spark):
    line = GOOD_POST.replace('"userName":"ada"', '"userName":12')
    row = valid_posts(parse_post_lines(lines_df(spark, [line]))).collect()[0]
    assert row.userName == "12"


@pytest.mark.parametrize("line, reason", [
    (GOOD_ACCOUNT, None),
    (GOOD_ACCOUNT.replace('"screenName":"ada",', ''), "screenName"),
    (GOOD_ACCOUNT.replace('"twitterID":1', '"twitterID":1.0'), "twitterID"),
    (GOOD_ACCOUNT.replace('"followersCount":9', '"followersCount":"9"'), "followersCount"),
    (GOOD_ACCOUNT.replace('"userType":"DESIGNER"', '"userType":null'), "userType"),
    (GOOD_ACCOUNT.replace('"userName":"Ada",', ''), None),
    (GOOD_ACCOUNT.replace('"userName":"Ada"', '"userName":null'), None),
    (GOOD_ACCOUNT.replace('"userName":"Ada"', '"userName":[1]'), "userName"),
    (GOOD_ACCOUNT.replace('"location":" London, UK\\t"', '"location":false'), "location"),
    ("{}", "twitterID"),
    ("not json", "malformed_json"),
])
def test_account_reasons(spark, line, reason):
    assert account_reason(spark, line) == reason


def test_account_cleaning(spark):
    lines = [GOOD_ACCOUNT, GOOD_ACCOUNT.replace('"userName":"Ada",', '').replace(
        '"location":" London, UK\\t"', '"location":null')]
    got = valid_accounts(parse_account_lines(lines_df(spark, lines))).orderBy("line_no").collect()
    assert (got[0].userName, got[0].location) == ("Ada", "London, UK")
    assert (got[1].userName, got[1].location) == ("Not Parseable", "Not Parseable")


def test_inner_unicode_space_is_kept(spark):
    line = GOOD_ACCOUNT.replace(" London, UK\\t", "\\u200bLondon\\r\\n")
    row = valid_accounts(parse_account_lines(lines_df(spark, [line]))).collect()[0]
    assert row.location == "​London"


def test_every_line_is_valid_or_rejected(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/status_lines.parquet")
    parsed = parse_post_lines(lines)
    total = lines.count()
    valid = parsed.filter("reason IS NULL").count()
    rejected = parsed.filter("reason IS NOT NULL").count()
    assert valid + rejected == total and rejected > 0


def test_text_files_keep_line_numbers(spark, scratch):
    import pathlib
    from tabletalk.sources.feeds import read_feed_text
    # two made-up landing files: one with a blank line and CRLF endings, one empty
    pathlib.Path(scratch, "a.jsonl").write_text(GOOD_POST + "\r\n\r\nnot json\r\n")
    pathlib.Path(scratch, "b.jsonl").write_text("")
    rows = sorted((r.file_name.rsplit("/", 1)[-1], r.line_no, r.line)
                  for r in read_feed_text(spark, scratch).collect())
    assert rows == [("a.jsonl", 1, GOOD_POST), ("a.jsonl", 2, ""), ("a.jsonl", 3, "not json")]
    reasons = [r.reason for r in parse_post_lines(read_feed_text(spark, scratch)).orderBy("line_no").collect()]
    assert reasons == [None, "malformed_json", "malformed_json"]
    plain = read_feed_text(spark, scratch, numbered=False).collect()
    assert sorted(r.line for r in plain) == sorted(["", GOOD_POST, "not json"])


def test_read_posts_and_accounts_from_files(spark, scratch):
    import pathlib
    from tabletalk.plans import reports
    from tabletalk.sources import read_accounts, read_posts
    # made-up raw files, one bad line each
    pathlib.Path(scratch, "posts.jsonl").write_text(GOOD_POST + "\n{broken\n")
    pathlib.Path(scratch, "users.jsonl").write_text(GOOD_ACCOUNT + "\n[]\n")
    posts = read_posts(spark, f"{scratch}/posts.jsonl")
    accounts = read_accounts(spark, f"{scratch}/users.jsonl")
    assert posts.count() == 1 and accounts.count() == 1
    got = reports.top_users_by_engagement(posts.select(*posts.columns[:10]), accounts.select(*accounts.columns[:8]),
                                          "2016.08.01", "2016.08.31").collect()
    assert [tuple(r) for r in got] == [("DESIGNER", "ada", "Ada", 10.0, 1)]
