-- The first 20 landed lines in arrival order.
WITH positions AS (
SELECT l.line_id,
       row_number() OVER (ORDER BY f.landed_at ASC NULLS LAST, l.file_name, l.line_no, l.line_id) - 1 AS seq
FROM sensor_lines l LEFT JOIN landing_files f USING (file_name)
)
SELECT l.line_id, p.seq AS position, l.line FROM sensor_lines l JOIN positions p USING (line_id) WHERE p.seq < 20
