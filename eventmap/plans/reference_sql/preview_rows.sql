SELECT CAST(row_number() OVER (ORDER BY fid, load_id) AS INTEGER) AS rn, fid, load_id,
       globalEventId, dtg, actor1Name, actor2Name
FROM stored_features ORDER BY fid, load_id LIMIT 20
