WITH f AS (
  SELECT fid, any_value(geom) AS geom, any_value(numMentions) AS m FROM stored_features GROUP BY fid),
t AS (
  SELECT zoom, fid, m,
    greatest(0, least(2 ** zoom - 1, floor((geom.x + 180) / 360 * 2 ** zoom))) AS tx,
    greatest(0, least(2 ** zoom - 1, floor((1 - asinh(tan(radians(geom.y))) / pi()) / 2 * 2 ** zoom))) AS ty
  FROM f, range(13) AS z(zoom))
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(tx AS INTEGER) AS tile_x, CAST(ty AS INTEGER) AS tile_y,
  count(*) AS features, CAST(sum(m) AS BIGINT) AS mentions,
  list(fid ORDER BY m DESC NULLS LAST, fid)[1:10] AS top_fids
FROM t GROUP BY ALL
