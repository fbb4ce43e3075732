SELECT fid, globalEventId, eventCode, eventBaseCode, eventRootCode, isRootEvent, actor1Name, actor1Code, actor1CountryCode, actor1GroupCode, actor1EthnicCode, actor1Religion1Code, actor1Religion2Code, actor2Name, actor2Code, actor2CountryCode, actor2GroupCode, actor2EthnicCode, actor2Religion1Code, actor2Religion2Code, quadClass, goldsteinScale, numMentions, numSources, numArticles, avgTone, dtg, geom, load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY fid ORDER BY load_id DESC) AS rk FROM stored_features) WHERE rk = 1
