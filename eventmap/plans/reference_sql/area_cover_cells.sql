WITH a AS (
  SELECT area_id,
    greatest(least(floor((west + 180.0) / 360.0 * 16.0), 15), 0) AS ix0,
    greatest(least(ceil((east + 180.0) / 360.0 * 16.0) - 1, 15), 0) AS ix1,
    greatest(least(floor((south + 90.0) / 180.0 * 16.0), 15), 0) AS iy0,
    greatest(least(ceil((north + 90.0) / 180.0 * 16.0) - 1, 15), 0) AS iy1
  FROM watch_areas
  WHERE west IS NOT NULL AND south IS NOT NULL AND east IS NOT NULL AND north IS NOT NULL
    AND west < east AND south < north),
c AS (
  SELECT area_id, CAST(ix AS BIGINT) AS ix, CAST(iy AS BIGINT) AS iy
  FROM a, range(CAST(ix0 AS BIGINT), CAST(ix1 AS BIGINT) + 1) r1(ix), range(CAST(iy0 AS BIGINT), CAST(iy1 AS BIGINT) + 1) r2(iy))
SELECT area_id,
  CAST((ix & 1) | ((iy & 1) << 1) | (((ix >> 1) & 1) << 2) | (((iy >> 1) & 1) << 3)
     | (((ix >> 2) & 1) << 4) | (((iy >> 2) & 1) << 5) | (((ix >> 3) & 1) << 6) | (((iy >> 3) & 1) << 7) AS INTEGER) AS z2
FROM c
