"""Location queries: cleaning, counting, resolving against the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabletalk.operators import geography
from tabletalk.operators import locations as loc
from tabletalk.operators.aliases import place_alias_closure as follow_aliases
from tabletalk.operators.posts import counted_posts
from tabletalk.plans import reports
from tabletalk.plans.sql_common import CLEAN_ACCOUNTS_CTE, COUNTED_POSTS_CTE, IN_RANGE_CTE
from tabletalk.schemas import DEFAULT_CANDIDATES, DEFAULT_LOCATIONS_K
from tabletalk.sources.replies import build_gazetteer as decode_gazetteer
from tabletalk.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "gamer_accounts"), read_table(spark, root, "places")


def clean_locations(spark: SparkSession, root: str) -> DataFrame:
    return loc.clean_locations(read_table(spark, root, "gamer_accounts"))


CLEAN_LOCATIONS_SQL = "WITH " + CLEAN_ACCOUNTS_CTE + """
SELECT twitterID, screenName, coalesce(userName, 'Not Parseable') AS userName, userType,
       clean_location AS location, length(clean_location) > 0 AS has_location
FROM clean"""


def location_counts(spark: SparkSession, root: str) -> DataFrame:
    return loc.location_counts(read_table(spark, root, "gamer_accounts"))


LOCATION_COUNTS_SQL = "WITH " + CLEAN_ACCOUNTS_CTE + """
SELECT clean_location AS location, count(*) AS count FROM located GROUP BY clean_location"""


def resolved_location_counts(spark: SparkSession, root: str) -> DataFrame:
    accounts, places = _inputs(spark, root)
    return loc.resolve_locations(loc.location_counts(accounts), places)


_RESOLVED = CLEAN_ACCOUNTS_CTE + """,
counts AS (SELECT clean_location AS location, count(*) AS count FROM located GROUP BY clean_location),
resolved AS (
  SELECT coalesce(p.address, c.location) AS location, CAST(sum(c.count) AS BIGINT) AS count,
         bool_or(p.query IS NOT NULL) AS resolved
  FROM counts c LEFT JOIN places p ON p.query = c.location
  GROUP BY coalesce(p.address, c.location)
)"""

RESOLVED_LOCATION_COUNTS_SQL = "WITH " + _RESOLVED + " SELECT location, count, resolved FROM resolved"


def attach_coordinates(spark: SparkSession, root: str) -> DataFrame:
    accounts, places = _inputs(spark, root)
    merged = loc.resolve_locations(loc.location_counts(accounts), places).drop("resolved")
    return loc.attach_coordinates(merged, places).select("location", "count", "geoLat", "geoLon")


ATTACH_COORDINATES_SQL = "WITH " + _RESOLVED + """
SELECT coalesce(p.address, r.location) AS location, r.count,
       coalesce(p.geoLat, 0.0) AS geoLat, coalesce(p.geoLon, 0.0) AS geoLon
FROM resolved r LEFT JOIN places p ON p.query = r.location"""


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    accounts, places = _inputs(spark, root)
    # This report is defined with the geocoding quota; top_locations_uncapped has none.
    return reports.top_locations(accounts, places, DEFAULT_CANDIDATES, DEFAULT_LOCATIONS_K)


def _top_locations_sql(capped: bool, with_rank: bool = False) -> str:
    cap = "ORDER BY count DESC, lower(location), location LIMIT 2000" if capped else ""
    rank = "t.rank_no, " if with_rank else ""
    order = "" if with_rank else "ORDER BY t.rank_no"
    return "WITH " + CLEAN_ACCOUNTS_CTE + f""",
counts AS (SELECT clean_location AS location, count(*) AS count FROM located GROUP BY clean_location),
cand AS (SELECT * FROM counts {cap}),
merged AS (
  SELECT coalesce(p.address, c.location) AS location, CAST(sum(c.count) AS BIGINT) AS count
  FROM cand c LEFT JOIN places p ON p.query = c.location
  GROUP BY coalesce(p.address, c.location)
),
top AS (
  SELECT *, row_number() OVER (ORDER BY count DESC, lower(location), location) AS rank_no
  FROM merged QUALIFY rank_no <= 25
)
SELECT {rank}coalesce(p.address, t.location) AS location, t.count,
       coalesce(p.geoLat, 0.0) AS geoLat, coalesce(p.geoLon, 0.0) AS geoLon
FROM top t LEFT JOIN places p ON p.query = t.location
{order}"""


TOP_LOCATIONS_SQL = _top_locations_sql(True)


def top_locations_uncapped(spark: SparkSession, root: str) -> DataFrame:
    accounts, places = _inputs(spark, root)
    return reports.top_locations(accounts, places, None, DEFAULT_LOCATIONS_K)


TOP_LOCATIONS_UNCAPPED_SQL = _top_locations_sql(False)


def top_locations_document(spark: SparkSession, root: str) -> DataFrame:
    accounts, places = _inputs(spark, root)
    return loc.top_locations_document(loc.top_locations(accounts, places, DEFAULT_CANDIDATES,
                                                        DEFAULT_LOCATIONS_K))


TOP_LOCATIONS_DOCUMENT_SQL = "WITH top_rows AS (" + _top_locations_sql(True, with_rank=True) + """)
SELECT CAST(to_json({'results': list({'location': location, 'count': count} ORDER BY rank_no)}) AS VARCHAR)
       AS document
FROM top_rows"""


def top_locations_per_category(spark: SparkSession, root: str) -> DataFrame:
    accounts, places = _inputs(spark, root)
    return loc.top_locations_per_category(accounts, places, 10)


TOP_LOCATIONS_PER_CATEGORY_SQL = "WITH " + CLEAN_ACCOUNTS_CTE + """,
r AS (
  SELECT l.userType, coalesce(p.address, l.clean_location) AS location, count(*) AS count
  FROM located l LEFT JOIN places p ON p.query = l.clean_location
  GROUP BY l.userType, coalesce(p.address, l.clean_location)
)
SELECT userType, CAST(rank_no AS INT) AS rank_no, location, count FROM (
  SELECT *, row_number() OVER (PARTITION BY userType ORDER BY count DESC, lower(location), location)
            AS rank_no FROM r) WHERE rank_no <= 10"""


def unresolved_locations(spark: SparkSession, root: str) -> DataFrame:
    accounts, places = _inputs(spark, root)
    return loc.unresolved_locations(accounts, places)


UNRESOLVED_LOCATIONS_SQL = "WITH " + CLEAN_ACCOUNTS_CTE + """
SELECT clean_location AS location, count(*) AS count FROM located
WHERE clean_location NOT IN (SELECT query FROM places)
GROUP BY clean_location"""


def gazetteer_coverage(spark: SparkSession, root: str) -> DataFrame:
    accounts, places = _inputs(spark, root)
    return loc.gazetteer_coverage(accounts, places)


GAZETTEER_COVERAGE_SQL = "WITH " + CLEAN_ACCOUNTS_CTE + """,
f AS (SELECT l.userType, l.clean_location, l.clean_location IN (SELECT query FROM places) AS hit
      FROM located l)
SELECT userType, count(*) AS located_rows, CAST(sum(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS resolved_rows,
       count(DISTINCT clean_location) AS distinct_locations,
       count(DISTINCT CASE WHEN hit THEN clean_location END) AS resolved_locations
FROM f GROUP BY userType"""


def place_alias_closure(spark: SparkSession, root: str) -> DataFrame:
    return follow_aliases(read_table(spark, root, "places"))


# names[i + 1] is the address of names[i]'s own row; a name is added while it is new.
PLACE_ALIAS_CLOSURE_SQL = """
WITH RECURSIVE walk AS (
  SELECT query, [query] AS names FROM places
  UNION ALL
  SELECT w.query, list_append(w.names, p.address)
  FROM walk w JOIN places p ON p.query = w.names[-1]
  WHERE NOT list_contains(w.names, p.address)
),
longest AS (
  SELECT query, names, names[-1] AS last_name FROM walk
  QUALIFY row_number() OVER (PARTITION BY query ORDER BY len(names) DESC) = 1
),
ended AS (
  SELECT l.*, coalesce(o.address <> l.last_name, false) AS cyclic, o.address AS next_name,
         CASE WHEN o.query IS NULL THEN b.geoLat ELSE o.geoLat END AS geoLat,
         CASE WHEN o.query IS NULL THEN b.geoLon ELSE o.geoLon END AS geoLon
  FROM longest l LEFT JOIN places o ON o.query = l.last_name LEFT JOIN places b ON b.query = l.names[-2]
)
SELECT query, CASE WHEN cyclic THEN list_min(names[list_position(names, next_name):]) ELSE last_name END AS canonical,
       CAST(CASE WHEN cyclic THEN len(names) ELSE len(names) - 1 END AS INT) AS steps, cyclic, geoLat, geoLon
FROM ended"""


def build_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return decode_gazetteer(read_table(spark, root, "geocoder_replies"))


BUILD_GAZETTEER_SQL = """
WITH r AS (
  SELECT query, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM geocoder_replies
),
usable AS (
  SELECT query,
         json_extract_string(body, '$.results[0].formatted_address') AS address,
         CAST(json_extract(body, '$.results[0].geometry.location.lat') AS DOUBLE) AS geoLat,
         CAST(json_extract(body, '$.results[0].geometry.location.lng') AS DOUBLE) AS geoLon
  FROM r
  WHERE is_obj AND json_type(body, '$.status') = 'VARCHAR' AND upper(json_extract_string(body, '$.status')) = 'OK'
    AND json_type(body, '$.results[0].formatted_address') = 'VARCHAR'
    AND json_type(body, '$.results[0].geometry.location.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(body, '$.results[0].geometry.location.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
by_query AS (
  SELECT query, min((address, geoLat, geoLon)) AS hit FROM usable GROUP BY query
),
flat AS (SELECT query, hit[1] AS address, hit[2] AS geoLat, hit[3] AS geoLon FROM by_query)
SELECT query, address, geoLat, geoLon FROM flat
UNION ALL
SELECT address, address, c[1], c[2] FROM (
  SELECT address, min((geoLat, geoLon)) AS c FROM flat GROUP BY address)
WHERE address NOT IN (SELECT query FROM flat)"""


def location_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Authors, posts and mean engagement per resolved author location, default range."""
    from tabletalk.operators.posts import counted_posts_in_range
    from tabletalk.schemas import DEFAULT_END, DEFAULT_START

    posts = counted_posts_in_range(read_table(spark, root, "posts"), DEFAULT_START, DEFAULT_END)
    accounts, places = _inputs(spark, root)
    return loc.location_engagement(posts, accounts, places)


LOCATION_ENGAGEMENT_SQL = "WITH " + IN_RANGE_CTE + ", " + CLEAN_ACCOUNTS_CTE + """,
resolved AS (
  SELECT l.screenName, coalesce(p.address, l.clean_location) AS location
  FROM located l LEFT JOIN places p ON p.query = l.clean_location
)
SELECT r.location, count(DISTINCT r.screenName) AS authors, count(*) AS posts, avg(i.engagement) AS averageLR
FROM in_range i JOIN resolved r ON r.screenName = i.userName
GROUP BY r.location"""


def resolve_free_text_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every account location with its best gazetteer match, despite case, spacing and several places."""
    accounts, places = _inputs(spark, root)
    return loc.resolve_free_text(loc.location_counts(accounts), places)


_FOLD = r"trim(regexp_replace(regexp_replace(lower({}), '[\x00-\x20]+', ' ', 'g'), ' ?, ?', ',', 'g'), ' ')"

RESOLVE_FREE_TEXT_LOCATIONS_SQL = "WITH " + CLEAN_ACCOUNTS_CTE + """,
counts AS (SELECT clean_location AS location, count(*) AS count FROM located GROUP BY clean_location),
spellings AS (SELECT *, """ + _FOLD.format("query") + """ AS key FROM places),
folded AS (SELECT * FROM spellings QUALIFY row_number() OVER (PARTITION BY key ORDER BY query) = 1),
pieces AS (
  SELECT location, unnest(range(len(p))) AS pos, unnest(p) AS piece
  FROM (SELECT location, regexp_split_to_array(location, '[|/;\u00b7]') AS p FROM counts)
),
parts AS (
  SELECT k.location, f.* EXCLUDE (key) FROM (SELECT location, pos, """ + _FOLD.format("piece") + """ AS key FROM pieces) k
  JOIN folded f USING (key) WHERE key <> ''
  QUALIFY row_number() OVER (PARTITION BY k.location ORDER BY pos) = 1
)
SELECT c.location, c.count,
       CASE WHEN e.query IS NOT NULL THEN 'exact' WHEN l.query IS NOT NULL THEN 'loose'
            WHEN p.query IS NOT NULL THEN 'part' ELSE 'none' END AS matched,
       coalesce(e.address, l.address, p.address, c.location) AS address,
       coalesce(e.geoLat, l.geoLat, p.geoLat, 0.0) AS geoLat, coalesce(e.geoLon, l.geoLon, p.geoLon, 0.0) AS geoLon
FROM counts c LEFT JOIN places e ON e.query = c.location
LEFT JOIN folded l ON l.key = """ + _FOLD.format("c.location") + """
LEFT JOIN parts p ON p.location = c.location"""


def geotagged_posts_by_place(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    """Geotagged posts and their authors per nearest gazetteer place within ``max_km``."""
    posts = counted_posts(read_table(spark, root, "posts"))
    return geography.posts_by_place(posts, read_table(spark, root, "places"), max_km)


GEOTAGGED_POSTS_BY_PLACE_SQL = "WITH " + COUNTED_POSTS_CTE + """,
tagged AS (
  SELECT geoLat, geoLon, userID FROM counted
  WHERE geoLat BETWEEN -90 AND 90 AND geoLon BETWEEN -180 AND 180 AND NOT (geoLat = 0 AND geoLon = 0)
),
apart AS (
  SELECT t.geoLat, t.geoLon, p.address, 2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(p.geoLat - t.geoLat) / 2), 2)
           + cos(radians(t.geoLat)) * cos(radians(p.geoLat)) * pow(sin(radians(p.geoLon - t.geoLon) / 2), 2)))) AS km
  FROM (SELECT DISTINCT geoLat, geoLon FROM tagged) t, places p
  WHERE p.geoLat BETWEEN -90 AND 90 AND p.geoLon BETWEEN -180 AND 180
),
nearest AS (
  SELECT * FROM apart WHERE km <= 50 QUALIFY row_number() OVER (PARTITION BY geoLat, geoLon ORDER BY km, address) = 1
)
SELECT address, count(*) AS posts, count(DISTINCT userID) AS authors
FROM tagged LEFT JOIN nearest USING (geoLat, geoLon) GROUP BY address"""
