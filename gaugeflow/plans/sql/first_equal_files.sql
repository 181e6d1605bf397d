-- First landed file with exactly the same lines in the same order as each file.
WITH contents AS (
  SELECT file_name, count(*) AS n_lines, list(line ORDER BY line_no, line_id) AS content FROM sensor_lines GROUP BY file_name
), ordered AS (
  SELECT c.*, row_number() OVER (ORDER BY f.landed_at ASC NULLS LAST, c.file_name) AS place
  FROM contents c LEFT JOIN landing_files f USING (file_name)
), firsts AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY place) AS first_file FROM ordered
)
SELECT file_name, n_lines, first_file, first_file <> file_name AS redelivered FROM firsts
