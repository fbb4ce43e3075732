SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp"
FROM line_records
