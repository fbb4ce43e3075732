WITH f AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(trim(string_split(line, chr(9))[41]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(trim(string_split(line, chr(9))[41]) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(trim(string_split(line, chr(9))[40]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(trim(string_split(line, chr(9))[40]) AS DOUBLE) END AS lat
  FROM export_lines)
SELECT array_to_string(string_split(line, chr(9))[1:42], chr(9)) AS line FROM f
WHERE lon > 112.8 AND lon < 154.0 AND lat > -43.9 AND lat < -9.1
