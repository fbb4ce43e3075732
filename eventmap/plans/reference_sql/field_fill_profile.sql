WITH l AS (
  SELECT CAST(strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS file_day,
         list_transform(string_split(line, chr(9)), lambda v: nullif(trim(v), '')) AS f
  FROM export_lines),
g AS (SELECT file_day, f, unnest(range(1, 43)) AS field FROM l)
SELECT file_day, CAST(field AS INTEGER) AS field, count(*) AS lines,
       count(*) FILTER (WHERE f[field] IS NULL) AS empty, count(DISTINCT f[field]) AS distinct_values
FROM g GROUP BY 1, 2
