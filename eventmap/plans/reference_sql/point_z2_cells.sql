WITH p AS (
  SELECT fid, any_value(geom) AS geom FROM stored_features GROUP BY fid),
i AS (
  SELECT fid,
    CAST(least(floor((geom.x + 180.0) / 360.0 * 4.0), 3) AS BIGINT) AS x4,
    CAST(least(floor((geom.y + 90.0) / 180.0 * 4.0), 3) AS BIGINT) AS y4,
    CAST(least(floor((geom.x + 180.0) / 360.0 * 16.0), 15) AS BIGINT) AS x8,
    CAST(least(floor((geom.y + 90.0) / 180.0 * 16.0), 15) AS BIGINT) AS y8
  FROM p)
SELECT fid,
  CAST((x4 & 1) | ((y4 & 1) << 1) | (((x4 >> 1) & 1) << 2) | (((y4 >> 1) & 1) << 3) AS INTEGER) AS z2_4,
  CAST((x8 & 1) | ((y8 & 1) << 1) | (((x8 >> 1) & 1) << 2) | (((y8 >> 1) & 1) << 3)
     | (((x8 >> 2) & 1) << 4) | (((y8 >> 2) & 1) << 5) | (((x8 >> 3) & 1) << 6) | (((y8 >> 3) & 1) << 7) AS INTEGER) AS z2_8
FROM i
