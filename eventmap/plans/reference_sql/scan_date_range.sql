SELECT CAST(strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS file_day, file_name, line_no, line
FROM export_lines
WHERE substr(file_name, 1, 8) BETWEEN '20240108' AND '20240114'
