WITH l AS (
  SELECT lower(regexp_replace(decode(value), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS v FROM line_records WHERE value IS NOT NULL),
t AS (
  SELECT CASE WHEN rtrim(v, ' ') = '' AND v <> '' THEN [] ELSE string_split(rtrim(v, ' '), ' ') END AS toks FROM l),
w AS (SELECT unnest(toks) AS word FROM t)
SELECT encode(word) AS key, from_hex(lpad(hex(n), 16, '0')) AS value, word, n FROM (
  SELECT word, row_number() OVER (PARTITION BY word) AS n FROM w)
