-- Place of every landed file in archives that end with the file reaching a multiple of 4 MiB.
WITH sizes AS (
  SELECT file_name, sum(strlen(line) + 1)::BIGINT AS n_bytes, count(*) AS n_lines FROM sensor_lines GROUP BY file_name
), files AS (
  SELECT file_name, landed_at, coalesce(n_bytes, 0) AS n_bytes, coalesce(n_lines, 0) AS n_lines
  FROM landing_files FULL JOIN sizes USING (file_name)
), placed AS (
  SELECT *, (sum(n_bytes) OVER (ORDER BY landed_at NULLS LAST, file_name) - n_bytes)::BIGINT AS before FROM files
)
SELECT file_name, before // 4194304 AS archive, before - min(before) OVER (PARTITION BY before // 4194304) AS start, n_bytes, n_lines
FROM placed
