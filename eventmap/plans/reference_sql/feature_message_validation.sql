WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS fid, decode(value) AS v, value IS NULL AS is_delete,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS vj
  FROM feature_messages),
j AS (
  SELECT *, vj IS NOT NULL AND json_type(vj) = 'OBJECT' AS is_object,
         json_extract_string(vj, '$.dtg') AS dtg_text,
         json_extract(vj, '$.geom') AS g,
         TRY_CAST(json_extract_string(vj, '$.geom.x') AS DOUBLE) AS gx,
         TRY_CAST(json_extract_string(vj, '$.geom.y') AS DOUBLE) AS gy
  FROM m),
c AS (
  SELECT *,
    CASE WHEN is_delete THEN NULL
         WHEN NOT is_object THEN 'bad_json'
         WHEN dtg_text IS NULL OR NOT regexp_full_match(dtg_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_strptime(dtg_text, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_date'
         WHEN g IS NOT NULL AND json_type(g) <> 'NULL' AND NOT (gx IS NOT NULL AND gy IS NOT NULL AND NOT isnan(gx) AND NOT isnan(gy)
              AND abs(gx) <= 180 AND abs(gy) <= 90) THEN 'bad_point' END AS reason
  FROM j),
t AS (
  SELECT "partition", "offset", "timestamp", fid, v, vj, is_delete, reason,
  json_extract_string(vj, '$.globalEventId') AS globalEventId,
  json_extract_string(vj, '$.eventCode') AS eventCode,
  json_extract_string(vj, '$.eventBaseCode') AS eventBaseCode,
  json_extract_string(vj, '$.eventRootCode') AS eventRootCode,
  TRY_CAST(json_extract_string(vj, '$.isRootEvent') AS INTEGER) AS isRootEvent,
  json_extract_string(vj, '$.actor1Name') AS actor1Name,
  json_extract_string(vj, '$.actor1Code') AS actor1Code,
  json_extract_string(vj, '$.actor1CountryCode') AS actor1CountryCode,
  json_extract_string(vj, '$.actor1GroupCode') AS actor1GroupCode,
  json_extract_string(vj, '$.actor1EthnicCode') AS actor1EthnicCode,
  json_extract_string(vj, '$.actor1Religion1Code') AS actor1Religion1Code,
  json_extract_string(vj, '$.actor1Religion2Code') AS actor1Religion2Code,
  json_extract_string(vj, '$.actor2Name') AS actor2Name,
  json_extract_string(vj, '$.actor2Code') AS actor2Code,
  json_extract_string(vj, '$.actor2CountryCode') AS actor2CountryCode,
  json_extract_string(vj, '$.actor2GroupCode') AS actor2GroupCode,
  json_extract_string(vj, '$.actor2EthnicCode') AS actor2EthnicCode,
  json_extract_string(vj, '$.actor2Religion1Code') AS actor2Religion1Code,
  json_extract_string(vj, '$.actor2Religion2Code') AS actor2Religion2Code,
  TRY_CAST(json_extract_string(vj, '$.quadClass') AS INTEGER) AS quadClass,
  TRY_CAST(json_extract_string(vj, '$.goldsteinScale') AS DOUBLE) AS goldsteinScale,
  TRY_CAST(json_extract_string(vj, '$.numMentions') AS INTEGER) AS numMentions,
  TRY_CAST(json_extract_string(vj, '$.numSources') AS INTEGER) AS numSources,
  TRY_CAST(json_extract_string(vj, '$.numArticles') AS INTEGER) AS numArticles,
  TRY_CAST(json_extract_string(vj, '$.avgTone') AS DOUBLE) AS avgTone,
  CAST(try_strptime(json_extract_string(vj, '$.dtg'), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS dtg,
  CASE WHEN gx IS NOT NULL AND gy IS NOT NULL AND NOT isnan(gx) AND NOT isnan(gy) AND abs(gx) <= 180 AND abs(gy) <= 90 THEN {'x': gx, 'y': gy} END AS geom
  FROM c)
SELECT "partition", "offset", fid, reason, v AS value FROM t WHERE reason IS NOT NULL
