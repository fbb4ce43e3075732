WITH a AS (
  SELECT * FROM watch_areas
  WHERE west IS NOT NULL AND south IS NOT NULL AND east IS NOT NULL AND north IS NOT NULL
    AND west < east AND south < north)
SELECT a.area_id, CAST(s.dtg AS DATE) AS day, count(*) AS features, sum(s.numMentions) AS mentions
FROM a JOIN stored_features s
  ON s.geom.x > a.west AND s.geom.x < a.east AND s.geom.y > a.south AND s.geom.y < a.north
GROUP BY 1, 2
