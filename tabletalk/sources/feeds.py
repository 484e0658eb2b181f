"""Parse raw JSON-lines feeds into typed rows, with a reject reason per bad line.

Each line is parsed once with ``from_json``.  Every field is read as a VARIANT,
so a wrongly typed value never spoils the parse of its neighbours and the JSON
kind of each value (string, integer, decimal, double, boolean, array, object,
null) is known exactly.  A line that is not a single JSON object lands in the
parser's corrupt-record column.  Validation is then a chain of built-in
column expressions evaluated in the JVM; no Python runs on the executors.

A line's reason is ``malformed_json`` or the name of the first field, in read
order, that is missing, null where required, or of the wrong kind or range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletalk.functions.dates import created_at, day_parts, local_day
from tabletalk.functions.text import clean_location, or_placeholder
from tabletalk.schemas import ACCOUNT_FIELDS, POST_FIELDS, POST_READ_ORDER

_CORRUPT = "_corrupt_record"
MALFORMED = "malformed_json"


# A line is parsed inside this frame: the parser ignores text after the first value, so the
# closing field is only read if the line is one complete JSON value.
_FRAME = ('{"record":', ',"complete":true}')
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": _CORRUPT}


def _framed_struct(fields: list[str]) -> str:
    inner = ", ".join(f"`{f}`: variant" for f in fields)
    return f"record struct<{inner}>, complete boolean, `{_CORRUPT}` string"


def _kind(v: Column) -> Column:
    """JSON kind of a variant value: STRING, BIGINT, DOUBLE, DECIMAL(p,s), BOOLEAN,
    ARRAY<..>, OBJECT<..>, VOID for a JSON null; null when the key is absent."""
    return F.schema_of_variant(v)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")


def _as(v: Column, type_name: str) -> Column:
    return F.try_variant_get(v, "$", type_name)


class _Field:
    """Validity test and typed value of one variant field."""

    def __init__(self, ok: Column, value: Column):
        self.ok = ok
        self.value = value


def _long_field(v: Column) -> _Field:
    return _Field(_kind(v) == "BIGINT", _as(v, "bigint"))


def _int_field(v: Column) -> _Field:
    value = _as(v, "int")
    return _Field((_kind(v) == "BIGINT") & value.isNotNull(), value)


def _double_field(v: Column) -> _Field:
    return _Field(_is_number(_kind(v)), _as(v, "double"))


def _number_text(line: Column, field: str) -> Column:
    """A bare number exactly as the line writes it; parsed numbers lose forms like 1.50.

    Quotes inside strings are escaped, so only a key is a quoted name without a backslash.
    """
    written = F.regexp_extract_all(line, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    return F.get(written, F.size(written) - 1)


def _text_value(v: Column, line: Column, field: str) -> Column:
    kind = _kind(v)
    return F.when(kind == "STRING", _as(v, "string")).when(
        _is_number(kind), F.coalesce(_number_text(line, field), _as(v, "string")))


def _text_field(v: Column, line: Column, field: str) -> _Field:
    """A string, or a bare number read as its text."""
    k = _kind(v)
    return _Field((k == "STRING") | _is_number(k), _text_value(v, line, field))


def _optional_text_field(v: Column, line: Column, field: str) -> _Field:
    """Like ``_text_field`` but absent or JSON null is allowed (and reads as null)."""
    k = _kind(v)
    return _Field(k.isNull() | (k == "VOID") | (k == "STRING") | _is_number(k), _text_value(v, line, field))


def _tag_array_field(v: Column) -> _Field:
    elements = _as(v, "array<variant>")
    all_strings = F.forall(elements, lambda x: F.schema_of_variant(x) == "STRING")
    ok = _kind(v).startswith("ARRAY") & elements.isNotNull() & all_strings
    return _Field(ok, F.transform(elements, lambda x: F.try_variant_get(x, "$", "string")))


def _first_failure(checks: list[tuple[str, Column]], parsed_ok: Column) -> Column:
    """``malformed_json`` or the first failing field name; null for a valid line."""
    reason = F.when(~parsed_ok, F.lit(MALFORMED))
    for name, ok in checks:
        reason = reason.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
    return reason


def _parsed(lines: DataFrame, fields: list[str], line_col: str, options: dict[str, str] = _STRICT) -> tuple[DataFrame, Column]:
    framed = F.concat(F.lit(_FRAME[0]), F.col(line_col), F.lit(_FRAME[1]))
    j = F.from_json(framed, _framed_struct(fields), options)
    # The parsed struct is produced by a one-element generator.  Filters on the
    # validation result cannot be pushed below a generator, so Catalyst never
    # copies the JSON parse into each field test: every line is parsed once.
    out = lines.select("*", F.explode(F.array(j)).alias("_j"))
    parsed_ok = (F.col("_j.record").isNotNull() & F.coalesce("_j.complete", F.lit(False))
                 & F.col(f"_j.{_CORRUPT}").isNull())
    return out, parsed_ok


def parse_post_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the ten typed post fields, ``createdAt``, and ``reason`` (null when valid).

    Valid: one JSON object with all ten keys present and non-null; ids JSON
    integers within 64 bits; counts JSON integers within 32 bits; coordinates
    JSON numbers; handle, text and date strings (a bare number reads as its
    text); tags an array of strings with no null; the date strict.
    """
    df, parsed_ok = _parsed(lines, POST_FIELDS, line_col)
    v = {f: F.col(f"_j.record.{f}") for f in POST_FIELDS}
    fields = {
        "statusID": _long_field(v["statusID"]),
        "userID": _long_field(v["userID"]),
        "userName": _text_field(v["userName"], F.col(line_col), "userName"),
        "retweetCount": _int_field(v["retweetCount"]),
        "favoriteCount": _int_field(v["favoriteCount"]),
        "filteredText": _text_field(v["filteredText"], F.col(line_col), "filteredText"),
        "createdDate": _text_field(v["createdDate"], F.col(line_col), "createdDate"),
        "geoLat": _double_field(v["geoLat"]),
        "geoLon": _double_field(v["geoLon"]),
        "hashTags": _tag_array_field(v["hashTags"]),
    }
    df = df.withColumns({f: fields[f].value for f in POST_FIELDS})
    df = df.withColumn("createdAt", created_at(F.col("createdDate")))
    checks = [(f, fields[f].ok & (F.col("createdAt").isNotNull() if f == "createdDate" else F.lit(True)))
              for f in POST_READ_ORDER]
    return df.withColumn("reason", _first_failure(checks, parsed_ok)).drop("_j")


def parse_account_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the eight typed account fields and ``reason`` (null when valid).

    ``userName`` and ``location`` may be absent or null; when present they must
    be strings (or bare numbers).  The returned fields are raw: no placeholder,
    no trimming.
    """
    df, parsed_ok = _parsed(lines, ACCOUNT_FIELDS, line_col)
    v = {f: F.col(f"_j.record.{f}") for f in ACCOUNT_FIELDS}
    fields = {
        "twitterID": _long_field(v["twitterID"]),
        "userName": _optional_text_field(v["userName"], F.col(line_col), "userName"),
        "screenName": _text_field(v["screenName"], F.col(line_col), "screenName"),
        "followersCount": _int_field(v["followersCount"]),
        "friendsCount": _int_field(v["friendsCount"]),
        "statusesCount": _int_field(v["statusesCount"]),
        "userType": _text_field(v["userType"], F.col(line_col), "userType"),
        "location": _optional_text_field(v["location"], F.col(line_col), "location"),
    }
    df = df.withColumns({f: fields[f].value for f in ACCOUNT_FIELDS})
    checks = [(f, fields[f].ok) for f in ACCOUNT_FIELDS]
    return df.withColumn("reason", _first_failure(checks, parsed_ok)).drop("_j")


_LOOSE = {"allowUnquotedFieldNames": "true", "allowUnquotedControlChars": "true"}


def _is_one_value(line: Column, options: dict[str, str]) -> Column:
    """The line is one complete JSON value under these parser options."""
    parsed = F.from_json(F.concat(F.lit(_FRAME[0]), line, F.lit(_FRAME[1])),
                         f"record variant, complete boolean, `{_CORRUPT}` string", options)
    return F.coalesce(parsed["complete"], F.lit(False)) & parsed[_CORRUPT].isNull()


def _loose_integer(v: Column, type_name: str) -> tuple[Column, Column]:
    """Value of an integer that may be quoted, and the array of forms that took."""
    text = _as(v, "string")
    quoted = (_kind(v) == "STRING") & text.rlike(r"\A-?[0-9]+\z")
    value = F.when(quoted, text.try_cast(type_name)).when(_kind(v) == "BIGINT", _as(v, type_name))
    return value, F.when(quoted, F.array(F.lit("quoted")))


def _filled_date(text: Column) -> Column:
    """A date text with its leading zeros filled in; other texts stay."""
    shape = r"\A([0-9]{4})\.([0-9]{1,2})\.([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) ([+-][0-9]{4})\z"
    two = [F.lpad(F.regexp_extract(text, shape, i), 2, "0") for i in range(2, 7)]
    return F.when(text.rlike(shape), F.format_string(
        "%s.%s.%s %s:%s:%s %s", F.left(text, F.lit(4)), *two, F.right(text, F.lit(5)))).otherwise(text)


def recover_post_lines(rejected: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejected post lines that are only written loosely: the ten fields and ``mended``.

    Allowed besides the rules of ``parse_post_lines`` are keys without quotes (``key``), raw
    tabs inside strings (``tab``), integers as strings of digits (``quoted``), counts with a
    fraction, which is dropped (``fraction``), and date parts without a leading zero
    (``date``).  ``mended`` names the forms that a line needed, ascending.  Lines that miss
    or distort data otherwise are left out.  Other columns of ``rejected`` stay.
    """
    line = F.col(line_col)
    # Tabs between values are regular, so the text with spaces for tabs shows what else is wrong.
    spaced = F.translate(line, "\t", " ")
    bare_keys = _STRICT | {"allowUnquotedFieldNames": "true"}
    shape = F.when(_is_one_value(line, _STRICT), F.array().cast("array<string>")).when(
        _is_one_value(line, bare_keys), F.array(F.lit("key"))).when(
        _is_one_value(spaced, _STRICT), F.array(F.lit("tab"))).when(
        _is_one_value(spaced, bare_keys), F.array(F.lit("key"), F.lit("tab")))
    df, parsed_ok = _parsed(rejected.withColumn("_shape", shape), POST_FIELDS, line_col, _STRICT | _LOOSE)
    v = {f: F.col(f"_j.record.{f}") for f in POST_FIELDS}
    values, forms, strict = {}, [F.col("_shape")], {}
    for f in ("statusID", "userID"):
        values[f], form = _loose_integer(v[f], "bigint")
        forms.append(form)
    for f in ("retweetCount", "favoriteCount"):
        whole, form = _loose_integer(v[f], "int")
        fraction = _kind(v[f]).startswith("DECIMAL")
        values[f] = F.when(fraction, _as(v[f], "int")).otherwise(whole)
        forms += [form, F.when(fraction, F.array(F.lit("fraction")))]
    for f in ("userName", "filteredText"):
        strict[f] = _text_field(v[f], line, f)
    for f in ("geoLat", "geoLon"):
        strict[f] = _double_field(v[f])
    strict["hashTags"] = _tag_array_field(v["hashTags"])
    values |= {f: F.when(field.ok, field.value) for f, field in strict.items()}
    written = F.when(_kind(v["createdDate"]) == "STRING", _as(v["createdDate"], "string"))
    values["createdDate"] = _filled_date(written)
    forms.append(F.when(written != values["createdDate"], F.array(F.lit("date"))))
    none = F.array().cast("array<string>")
    mended = F.array_sort(F.array_distinct(F.concat(*[F.coalesce(f, none) for f in forms])))
    df = df.withColumns({f: values[f] for f in POST_FIELDS} | {"mended": mended})
    whole = created_at(F.col("createdDate")).isNotNull() & parsed_ok & F.col("_shape").isNotNull()
    for f in POST_FIELDS:
        whole = whole & F.col(f).isNotNull()
    return df.filter(whole & (F.size("mended") > 0)).drop("_j", "_shape")


def valid_posts(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accepted post lines: the ten fields, date columns and the line's origin."""
    day = local_day(F.col("createdAt"), tz)
    out = parsed.filter(F.col("reason").isNull()).withColumn("createdDay", day)
    out = out.withColumns(day_parts(F.col("createdDay")))
    return out.select(*POST_FIELDS, "createdAt", "createdDay", "shortDate", "year", "month", "day",
                      "file_name", "line_no")


def valid_accounts(parsed: DataFrame) -> DataFrame:
    """Accepted account lines, with placeholders and a cleaned location."""
    out = parsed.filter(F.col("reason").isNull())
    out = out.withColumns({"userName": or_placeholder(F.col("userName")),
                           "location": clean_location(F.col("location"))})
    return out.select(*ACCOUNT_FIELDS, "file_name", "line_no")


def _rejects(parsed: DataFrame, source: str, line_col: str) -> DataFrame:
    return (parsed.filter(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), "file_name", "line_no",
                    F.col(line_col).alias("line"), "reason"))


def rejected_post_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    return _rejects(parsed, "post", line_col)


def rejected_account_lines(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    return _rejects(parsed, "account", line_col)


def read_feed_text(spark, path: str, numbered: bool = True) -> DataFrame:
    """Raw JSON-lines files as feed rows: file_name, line_no, received_at, line.

    ``received_at`` is the file's modification time.  With ``numbered`` each
    file is read whole by one task and split into lines, which gives exact
    1-based line numbers (suited to landing files of bounded size, such as one
    per hour and collector).  Without it the files are read line by line in
    parallel splits, and ``line_no`` is null.  A final newline does not start
    another line; a trailing carriage return is dropped from each line.
    """
    meta = [F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("received_at")]
    if not numbered:
        return (spark.read.text(path, lineSep="\n").select(*meta, "value")
                .select("file_name", F.lit(None).cast("long").alias("line_no"), "received_at",
                        F.regexp_replace("value", r"\r\z", "").alias("line")))
    files = spark.read.text(path, wholetext=True).select(*meta, "value")
    body = F.regexp_replace("value", r"\n\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
    return (files.select("file_name", "received_at", F.posexplode(lines).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "received_at",
                    F.regexp_replace("line", r"\r\z", "").alias("line")))


def read_posts(spark, path: str, tz: str = "UTC", numbered: bool = False) -> DataFrame:
    """Valid posts, with date columns, from JSON-lines files (bad lines left out).

    Large files are read in parallel splits; ``numbered`` gives line numbers instead.
    """
    return valid_posts(parse_post_lines(read_feed_text(spark, path, numbered)), tz)


def read_accounts(spark, path: str, numbered: bool = False) -> DataFrame:
    """Valid accounts, with placeholders and cleaned locations; files are read as in ``read_posts``."""
    return valid_accounts(parse_account_lines(read_feed_text(spark, path, numbered)))
