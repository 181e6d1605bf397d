-- Every landed line, unchanged.
SELECT line_id, line FROM sensor_lines
