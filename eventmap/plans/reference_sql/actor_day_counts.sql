SELECT actor1Code, CAST(dtg AS DATE) AS day, count(*) AS features, sum(numMentions) AS mentions
FROM stored_features GROUP BY 1, 2
