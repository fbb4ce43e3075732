SELECT line AS value FROM export_lines
