-- Arrival position of every landed line: files by landing time (unknown files last), then name, line number, line id.
SELECT l.line_id,
       row_number() OVER (ORDER BY f.landed_at ASC NULLS LAST, l.file_name, l.line_no, l.line_id) - 1 AS seq
FROM sensor_lines l LEFT JOIN landing_files f USING (file_name)
