WITH RECURSIVE p AS MATERIALIZED (
  SELECT DISTINCT CAST(dtg AS DATE) AS day, fid, geom.x AS x, geom.y AS y FROM stored_features),
near AS MATERIALIZED (
  SELECT * FROM (
    SELECT a.day, a.fid, b.fid AS other,
         2 * 6371008.7714 * asin(sqrt(least(1.0, pow(sin((radians(b.y) - radians(a.y)) / 2), 2)
         + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin((radians(b.x) - radians(a.x)) / 2), 2)))) AS distance_m
    FROM p a JOIN p b ON a.day = b.day) WHERE distance_m <= 50000),
cores AS MATERIALIZED (SELECT day, fid FROM near GROUP BY day, fid HAVING count(*) >= 4),
links AS MATERIALIZED (
  SELECT n.* FROM near n JOIN cores a ON a.day = n.day AND a.fid = n.fid JOIN cores b ON b.day = n.day AND b.fid = n.other),
reached AS (
  SELECT day, fid, fid AS other FROM cores
  UNION
  SELECT r.day, r.fid, l.other FROM reached r JOIN links l ON l.day = r.day AND l.fid = r.other),
named AS MATERIALIZED (SELECT day, fid, min(other) AS hotspot FROM reached GROUP BY day, fid)
SELECT day, fid, hotspot, TRUE AS core FROM named
UNION ALL
SELECT n.day, n.fid, arg_min(c.hotspot, (n.distance_m, n.other)) AS hotspot, FALSE AS core
FROM near n JOIN named c ON c.day = n.day AND c.fid = n.other
WHERE NOT EXISTS (FROM cores k WHERE k.day = n.day AND k.fid = n.fid)
GROUP BY n.day, n.fid
