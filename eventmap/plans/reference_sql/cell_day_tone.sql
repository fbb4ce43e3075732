WITH c AS (
  SELECT CAST(dtg AS DATE) AS day, avgTone, goldsteinScale,
         CAST(least(floor((geom.x + 180.0) / 360.0 * 16.0), 15) AS BIGINT) AS ix,
         CAST(least(floor((geom.y + 90.0) / 180.0 * 16.0), 15) AS BIGINT) AS iy
  FROM stored_features)
SELECT day,
  CAST((ix & 1) | ((iy & 1) << 1) | (((ix >> 1) & 1) << 2) | (((iy >> 1) & 1) << 3)
     | (((ix >> 2) & 1) << 4) | (((iy >> 2) & 1) << 5) | (((ix >> 3) & 1) << 6) | (((iy >> 3) & 1) << 7) AS INTEGER) AS z2,
  count(*) AS features, avg(avgTone) AS avg_tone, min(goldsteinScale) AS min_goldstein,
  max(goldsteinScale) AS max_goldstein
FROM c GROUP BY 1, 2
