"""Schemas, field orders and fixed values shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# Account profile fields, in the order the export writes and validation reads them.
ACCOUNT_FIELDS = ["twitterID", "userName", "screenName", "followersCount",
                  "friendsCount", "statusesCount", "userType", "location"]

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("twitterID", T.LongType()),
    T.StructField("userName", T.StringType()),
    T.StructField("screenName", T.StringType()),
    T.StructField("followersCount", T.IntegerType()),
    T.StructField("friendsCount", T.IntegerType()),
    T.StructField("statusesCount", T.IntegerType()),
    T.StructField("userType", T.StringType()),
    T.StructField("location", T.StringType()),
])

# Post fields in table (and feed) order.
POST_FIELDS = ["statusID", "userID", "userName", "retweetCount", "favoriteCount",
               "filteredText", "geoLat", "geoLon", "createdDate", "hashTags"]

# The order in which a post line's fields are validated; the first failure is
# the reject reason.
POST_READ_ORDER = ["statusID", "userID", "userName", "retweetCount", "favoriteCount",
                   "filteredText", "createdDate", "geoLat", "geoLon", "hashTags"]

POST_SCHEMA = T.StructType([
    T.StructField("statusID", T.LongType()),
    T.StructField("userID", T.LongType()),
    T.StructField("userName", T.StringType()),
    T.StructField("retweetCount", T.IntegerType()),
    T.StructField("favoriteCount", T.IntegerType()),
    T.StructField("filteredText", T.StringType()),
    T.StructField("geoLat", T.DoubleType()),
    T.StructField("geoLon", T.DoubleType()),
    T.StructField("createdDate", T.StringType()),
    T.StructField("hashTags", T.ArrayType(T.StringType())),
])

# Columns an ingested post carries beyond the ten feed fields.
POST_DERIVED_SCHEMA = T.StructType(POST_SCHEMA.fields + [
    T.StructField("createdAt", T.TimestampType()),
    T.StructField("createdDay", T.DateType()),
    T.StructField("shortDate", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

INGESTED_ACCOUNT_SCHEMA = T.StructType(ACCOUNT_SCHEMA.fields + [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

# Raw feed rows: one JSON text per line, with where and when it landed.
FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

GAZETTEER_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("geoLat", T.DoubleType()),
    T.StructField("geoLon", T.DoubleType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# The five author categories the engagement report knows, in report order.
KNOWN_CATEGORIES = ["DESIGNER", "PUBLISHER", "REVIEWER", "CONVENTION", "COMMUNITY"]

# Post date text: local time with a numeric UTC offset, e.g. 2016.08.04 23:30:00 -0500.
CREATED_DATE_PATTERN = "yyyy.MM.dd HH:mm:ss Z"
CREATED_DATE_REGEX = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
CREATED_DATE_LENGTH = 25
SHORT_DATE_PATTERN = "yyyy.MM.dd"

# Placeholder for a missing display name or location.
NOT_PARSEABLE = "Not Parseable"

# Embed address of a post: prefix + handle + "/status/" + id.
EMBED_PREFIX = "https://publish.twitter.com/oembed?url=https://twitter.com/"
EMBED_STATUS = "/status/"

# Labels of the two summary rows of the hashtag report.
ALL_TAGS_LABEL = "All HashTags"
OTHER_TAGS_LABEL = "Other HashTags"

# Report defaults: the date range, tag, term and list length of the batch job.
DEFAULT_START = "2016.01.01"
DEFAULT_END = "2016.10.31"
DEFAULT_TAG = "GenCon2016"
DEFAULT_TERM = "Terraforming Mars"
DEFAULT_N = 20
DEFAULT_CANDIDATES = 2000
DEFAULT_LOCATIONS_K = 25
