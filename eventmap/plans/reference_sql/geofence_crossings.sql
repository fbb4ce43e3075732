WITH m AS (
  SELECT *, decode(key) AS fid, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM feature_messages),
j AS (
  SELECT *, TRY_CAST(v ->> '$.geom.x' AS DOUBLE) AS x, TRY_CAST(v ->> '$.geom.y' AS DOUBLE) AS y,
         coalesce(json_type(v, '$.geom') <> 'NULL', FALSE) AS located
  FROM m),
valid AS (
  SELECT * FROM j
  WHERE value IS NULL
     OR (json_type(v) = 'OBJECT' AND regexp_full_match(v ->> '$.dtg', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         AND try_strptime(v ->> '$.dtg', '%Y-%m-%dT%H:%M:%S') IS NOT NULL
         AND (NOT located OR (abs(x) <= 180 AND abs(y) <= 90)))),
inside AS (
  SELECT a.area_id, "partition", "offset", fid, "timestamp",
         coalesce(value IS NOT NULL AND located AND x > west AND x < east AND y > south AND y < north, FALSE) AS now
  FROM valid CROSS JOIN watch_areas a
  WHERE west < east AND south < north),
steps AS (
  SELECT *, lag(now, 1, FALSE) OVER (PARTITION BY area_id, fid ORDER BY "offset") AS before FROM inside)
SELECT area_id, "partition", "offset", fid, "timestamp", CASE WHEN now THEN 'enter' ELSE 'exit' END AS crossing
FROM steps WHERE now <> before
