WITH l AS (
  SELECT lower(regexp_replace(decode(value), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS v FROM line_records WHERE value IS NOT NULL),
t AS (
  SELECT CASE WHEN rtrim(v, ' ') = '' AND v <> '' THEN [] ELSE string_split(rtrim(v, ' '), ' ') END AS toks FROM l)
SELECT w AS word, count(*) AS count FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w
