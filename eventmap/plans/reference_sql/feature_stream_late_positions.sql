WITH m AS (
  SELECT topic, decode(key) AS fid, "offset", epoch_us("timestamp") AS ts FROM feature_messages
  UNION ALL
  SELECT topic, decode(key) AS fid, "offset", epoch_us("timestamp") AS ts FROM position_messages),
b AS (
  SELECT *, greatest(0, max(ts) OVER (PARTITION BY topic, fid ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts) AS behind
  FROM m)
SELECT topic, fid, count(*) AS messages, count(*) FILTER (behind > 0) AS late_messages,
       coalesce(max(behind), 0)::BIGINT AS max_late_us
FROM b GROUP BY topic, fid
