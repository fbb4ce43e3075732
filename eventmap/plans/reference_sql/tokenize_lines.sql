WITH l AS (
  SELECT "partition", "offset",
         lower(regexp_replace(decode(value), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS v
  FROM line_records WHERE value IS NOT NULL),
t AS (
  SELECT "partition", "offset",
         CASE WHEN rtrim(v, ' ') = '' AND v <> '' THEN [] ELSE string_split(rtrim(v, ' '), ' ') END AS toks
  FROM l)
SELECT "partition", "offset", CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token
FROM t
