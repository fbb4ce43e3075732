WITH m AS (
  SELECT *, decode(key) AS fid, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM position_messages),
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
p AS (
  SELECT DISTINCT fid, "timestamp" AS ts, x, y FROM valid WHERE value IS NOT NULL AND located),
met AS (
  SELECT a.fid AS fid_a, b.fid AS fid_b, greatest(a.ts, b.ts) AS ts,
         2 * 6371008.7714 * asin(sqrt(least(1.0, pow(sin((radians(b.y) - radians(a.y)) / 2), 2)
         + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin((radians(b.x) - radians(a.x)) / 2), 2)))) AS distance_m
  FROM p a JOIN p b ON a.fid < b.fid AND b.ts BETWEEN a.ts - INTERVAL 10 MINUTE AND a.ts + INTERVAL 10 MINUTE)
SELECT fid_a, fid_b, min(ts) AS first_at, min(distance_m) AS min_distance_m
FROM met WHERE distance_m <= 1000 GROUP BY fid_a, fid_b
