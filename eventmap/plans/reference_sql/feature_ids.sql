SELECT file_name, line_no, md5(line) AS fid FROM export_lines
