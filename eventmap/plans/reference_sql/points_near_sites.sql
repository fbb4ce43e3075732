WITH s AS (SELECT * FROM watch_sites WHERE lon IS NOT NULL AND lat IS NOT NULL AND radius_m > 0),
f AS (SELECT fid, load_id, geom, count(*) AS n FROM stored_features GROUP BY fid, load_id, geom),
d AS (
  SELECT s.site_id, f.fid, f.load_id, f.n, s.radius_m,
    2 * 6371008.7714 * asin(sqrt(least(1.0,
      pow(sin((radians(f.geom.y) - radians(s.lat)) / 2), 2)
      + cos(radians(s.lat)) * cos(radians(f.geom.y)) * pow(sin((radians(f.geom.x) - radians(s.lon)) / 2), 2)))) AS distance_m
  FROM s, f)
SELECT site_id, fid, load_id, n, distance_m FROM d WHERE distance_m <= radius_m
