-- Log lines within the forwarder's buffer: 524,288 bytes for event logs, 131,072 otherwise.
SELECT hostname, file_path, line_no, line, ingested_at
FROM log_lines
WHERE strlen(line) <= CASE WHEN file_path LIKE '%/eventlog' THEN 524288 ELSE 131072 END
