SELECT * EXCLUDE (geom, load_id), geom.x AS lon, geom.y AS lat, load_id
FROM stored_features
