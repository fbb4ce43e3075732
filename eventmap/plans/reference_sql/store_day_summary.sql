SELECT CAST(dtg AS DATE) AS day, count(*) AS rows, count(DISTINCT fid) AS distinct_fids,
       count(DISTINCT load_id) AS loads, min(geom.x) AS min_x, min(geom.y) AS min_y,
       max(geom.x) AS max_x, max(geom.y) AS max_y
FROM stored_features GROUP BY 1
