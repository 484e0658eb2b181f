"""SQL text shared by the independent statements of the query modules.

These statements restate, in portable SQL over the stored tables, what the
DataFrame queries compute; the test suite runs them in DuckDB and compares.
"""

# Counted posts of the ``posts`` table with their UTC instant and day.
COUNTED_POSTS_CTE = r"""
counted AS (
  SELECT p.*,
         timezone('UTC', try_strptime(createdDate, '%Y.%m.%d %H:%M:%S %z')) AS createdAt,
         CAST(timezone('UTC', try_strptime(createdDate, '%Y.%m.%d %H:%M:%S %z')) AS DATE) AS createdDay,
         CAST(favoriteCount AS BIGINT) + CAST(retweetCount AS BIGINT) AS engagement
  FROM posts p
  WHERE statusID IS NOT NULL AND userID IS NOT NULL AND userName IS NOT NULL
    AND retweetCount IS NOT NULL AND favoriteCount IS NOT NULL AND filteredText IS NOT NULL
    AND geoLat IS NOT NULL AND geoLon IS NOT NULL AND createdDate IS NOT NULL
    AND hashTags IS NOT NULL AND len(list_filter(hashTags, lambda t: t IS NULL)) = 0
    AND length(createdDate) = 25
    AND regexp_full_match(createdDate, '[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
    AND try_strptime(createdDate, '%Y.%m.%d %H:%M:%S %z') IS NOT NULL
)"""

# Counted posts whose UTC day lies in the default report range.
IN_RANGE_CTE = COUNTED_POSTS_CTE + r""",
in_range AS (
  SELECT * FROM counted WHERE createdDay BETWEEN DATE '2016-01-01' AND DATE '2016-10-31'
)"""

# Cleaned account locations (placeholder for null, edge characters up to U+0020 removed).
CLEAN_ACCOUNTS_CTE = r"""
clean AS (
  SELECT a.*,
         CASE WHEN location IS NULL THEN 'Not Parseable'
              ELSE regexp_replace(location, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS clean_location
  FROM gamer_accounts a
),
located AS (SELECT * FROM clean WHERE length(clean_location) > 0)"""

# Post feed lines with the first failing field (NULL when valid) and typed values.
POST_LINES_CTE = r"""
pl AS (
  SELECT file_name, line_no, received_at, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
  FROM status_lines
),
pk AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(line, '$.statusID') END AS t_sid,
    CASE WHEN is_obj THEN json_type(line, '$.userID') END AS t_uid,
    CASE WHEN is_obj THEN json_type(line, '$.userName') END AS t_un,
    CASE WHEN is_obj THEN json_type(line, '$.retweetCount') END AS t_rt,
    CASE WHEN is_obj THEN json_type(line, '$.favoriteCount') END AS t_fav,
    CASE WHEN is_obj THEN json_type(line, '$.filteredText') END AS t_txt,
    CASE WHEN is_obj THEN json_type(line, '$.createdDate') END AS t_cd,
    CASE WHEN is_obj THEN json_type(line, '$.geoLat') END AS t_lat,
    CASE WHEN is_obj THEN json_type(line, '$.geoLon') END AS t_lon,
    CASE WHEN is_obj THEN json_type(line, '$.hashTags') END AS t_tags,
    CASE WHEN is_obj THEN json_extract_string(line, '$.createdDate') END AS cd
  FROM pl
),
post_lines AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'malformed_json'
      WHEN NOT (coalesce(t_sid IN ('BIGINT', 'UBIGINT'), false)
                AND TRY_CAST(json_extract_string(line, '$.statusID') AS BIGINT) IS NOT NULL) THEN 'statusID'
      WHEN NOT (coalesce(t_uid IN ('BIGINT', 'UBIGINT'), false)
                AND TRY_CAST(json_extract_string(line, '$.userID') AS BIGINT) IS NOT NULL) THEN 'userID'
      WHEN NOT coalesce(t_un IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN 'userName'
      WHEN NOT (coalesce(t_rt IN ('BIGINT', 'UBIGINT'), false)
                AND TRY_CAST(json_extract_string(line, '$.retweetCount') AS INTEGER) IS NOT NULL) THEN 'retweetCount'
      WHEN NOT (coalesce(t_fav IN ('BIGINT', 'UBIGINT'), false)
                AND TRY_CAST(json_extract_string(line, '$.favoriteCount') AS INTEGER) IS NOT NULL) THEN 'favoriteCount'
      WHEN NOT coalesce(t_txt IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN 'filteredText'
      WHEN NOT (coalesce(t_cd = 'VARCHAR', false) AND length(cd) = 25
                AND regexp_full_match(cd, '[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
                AND try_strptime(cd, '%Y.%m.%d %H:%M:%S %z') IS NOT NULL) THEN 'createdDate'
      WHEN NOT coalesce(t_lat IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN 'geoLat'
      WHEN NOT coalesce(t_lon IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN 'geoLon'
      WHEN NOT (coalesce(t_tags = 'ARRAY', false)
                AND len(list_filter(json_extract(line, '$.hashTags[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0)
        THEN 'hashTags'
    END AS reason
  FROM pk
)"""

# Valid post lines with typed fields and UTC date columns.
INGESTED_POSTS_CTE = POST_LINES_CTE + r""",
ingested AS (
  SELECT CAST(json_extract_string(line, '$.statusID') AS BIGINT) AS statusID,
         CAST(json_extract_string(line, '$.userID') AS BIGINT) AS userID,
         json_extract_string(line, '$.userName') AS userName,
         CAST(json_extract_string(line, '$.retweetCount') AS INTEGER) AS retweetCount,
         CAST(json_extract_string(line, '$.favoriteCount') AS INTEGER) AS favoriteCount,
         json_extract_string(line, '$.filteredText') AS filteredText,
         CAST(json_extract(line, '$.geoLat') AS DOUBLE) AS geoLat,
         CAST(json_extract(line, '$.geoLon') AS DOUBLE) AS geoLon,
         cd AS createdDate,
         json_extract_string(line, '$.hashTags[*]') AS hashTags,
         timezone('UTC', strptime(cd, '%Y.%m.%d %H:%M:%S %z')) AS createdAt,
         file_name, line_no, received_at
  FROM post_lines WHERE reason IS NULL
)"""

# Account export lines with the first failing field (NULL when valid).
ACCOUNT_LINES_CTE = r"""
al AS (
  SELECT file_name, line_no, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
  FROM profile_lines
),
ak AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(line, '$.twitterID') END AS t_id,
    CASE WHEN is_obj THEN json_type(line, '$.userName') END AS t_un,
    CASE WHEN is_obj THEN json_type(line, '$.screenName') END AS t_sn,
    CASE WHEN is_obj THEN json_type(line, '$.followersCount') END AS t_fo,
    CASE WHEN is_obj THEN json_type(line, '$.friendsCount') END AS t_fr,
    CASE WHEN is_obj THEN json_type(line, '$.statusesCount') END AS t_st,
    CASE WHEN is_obj THEN json_type(line, '$.userType') END AS t_ut,
    CASE WHEN is_obj THEN json_type(line, '$.location') END AS t_loc
  FROM al
),
account_lines AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'malformed_json'
      WHEN NOT (coalesce(t_id IN ('BIGINT', 'UBIGINT'), false)
                AND TRY_CAST(json_extract_string(line, '$.twitterID') AS BIGINT) IS NOT NULL) THEN 'twitterID'
      WHEN NOT (t_un IS NULL OR t_un IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'userName'
      WHEN NOT coalesce(t_sn IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN 'screenName'
      WHEN NOT (coalesce(t_fo IN ('BIGINT', 'UBIGINT'), false)
                AND TRY_CAST(json_extract_string(line, '$.followersCount') AS INTEGER) IS NOT NULL) THEN 'followersCount'
      WHEN NOT (coalesce(t_fr IN ('BIGINT', 'UBIGINT'), false)
                AND TRY_CAST(json_extract_string(line, '$.friendsCount') AS INTEGER) IS NOT NULL) THEN 'friendsCount'
      WHEN NOT (coalesce(t_st IN ('BIGINT', 'UBIGINT'), false)
                AND TRY_CAST(json_extract_string(line, '$.statusesCount') AS INTEGER) IS NOT NULL) THEN 'statusesCount'
      WHEN NOT coalesce(t_ut IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN 'userType'
      WHEN NOT (t_loc IS NULL OR t_loc IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'location'
    END AS reason
  FROM ak
)"""
