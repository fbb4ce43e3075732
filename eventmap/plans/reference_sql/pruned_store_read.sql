SELECT fid, globalEventId, eventCode, eventBaseCode, eventRootCode, isRootEvent, actor1Name, actor1Code, actor1CountryCode, actor1GroupCode, actor1EthnicCode, actor1Religion1Code, actor1Religion2Code, actor2Name, actor2Code, actor2CountryCode, actor2GroupCode, actor2EthnicCode, actor2Religion1Code, actor2Religion2Code, quadClass, goldsteinScale, numMentions, numSources, numArticles, avgTone, dtg, geom, load_id FROM stored_features
WHERE CAST(dtg AS DATE) BETWEEN DATE '2023-12-25' AND DATE '2024-01-02'
  AND geom.x > 150.5 AND geom.x < 151.4 AND geom.y > -34.2 AND geom.y < -33.5
