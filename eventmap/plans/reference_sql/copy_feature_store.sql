SELECT fid, globalEventId, eventCode, eventBaseCode, eventRootCode, isRootEvent, actor1Name, actor1Code, actor1CountryCode, actor1GroupCode, actor1EthnicCode, actor1Religion1Code, actor1Religion2Code, actor2Name, actor2Code, actor2CountryCode, actor2GroupCode, actor2EthnicCode, actor2Religion1Code, actor2Religion2Code, quadClass, goldsteinScale, numMentions, numSources, numArticles, avgTone, dtg, geom, load_id, CAST(dtg AS DATE) AS day,
  CAST((x & 1) | ((y & 1) << 1) | (((x >> 1) & 1) << 2) | (((y >> 1) & 1) << 3)
     | (((x >> 2) & 1) << 4) | (((y >> 2) & 1) << 5) | (((x >> 3) & 1) << 6) | (((y >> 3) & 1) << 7) AS INTEGER) AS z2
FROM (SELECT *, CAST(least(floor((geom.x + 180.0) / 360.0 * 16.0), 15) AS BIGINT) AS x,
                CAST(least(floor((geom.y + 90.0) / 180.0 * 16.0), 15) AS BIGINT) AS y FROM stored_features)
