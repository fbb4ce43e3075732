WITH s AS (SELECT * FROM watch_sites WHERE lon IS NOT NULL AND lat IS NOT NULL),
f AS (SELECT fid, any_value(geom) AS geom FROM stored_features GROUP BY fid),
d AS (
  SELECT s.site_id, f.fid,
    2 * 6371008.7714 * asin(sqrt(least(1.0,
      pow(sin((radians(f.geom.y) - radians(s.lat)) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(f.geom.y)) * pow(sin((radians(f.geom.x) - radians(s.lon)) / 2), 2)))) AS distance_m
  FROM s, f WHERE f.geom IS NOT NULL)
SELECT site_id, rank, fid, distance_m FROM (
  SELECT site_id, fid, distance_m,
         CAST(row_number() OVER (PARTITION BY site_id ORDER BY distance_m, fid) AS INTEGER) AS rank FROM d)
WHERE rank <= 5
