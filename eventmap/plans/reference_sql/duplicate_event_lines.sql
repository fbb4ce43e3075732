SELECT md5(line) AS fid, count(*) AS occurrences, count(DISTINCT file_name) AS files,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM export_lines GROUP BY md5(line) HAVING count(*) >= 2
