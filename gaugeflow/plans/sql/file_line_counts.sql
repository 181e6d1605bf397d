-- Per landed file: landing facts, line count, well-formed lines and malformed lines by reason.
WITH classified AS (
WITH pieces AS (
  SELECT *, string_split(line, ',') AS f FROM sensor_lines
), stripped AS (
  SELECT *, trim(f[1], E' \t\r') AS ts_text, f[2] AS sensor_text, trim(f[3], E' \t\r') AS value_text FROM pieces
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN try_cast(ts_text AS BIGINT) END AS p_ts,
    CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')
         THEN try_cast(value_text AS DOUBLE) END AS p_value
  FROM stripped
)
SELECT line_id, file_name, line_no, line,
  CASE WHEN trim(line, E' \t\r') = '' THEN 'empty'
       WHEN len(f) < 3 THEN 'too_few_fields'
       WHEN p_ts IS NULL THEN 'bad_ts'
       WHEN p_value IS NULL THEN 'bad_value' END AS reason,
  p_ts AS ts, sensor_text AS sensor, p_value AS value
FROM parsed
), per_file AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_good,
    count(*) FILTER (WHERE reason = 'empty') AS n_empty, count(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few_fields,
    count(*) FILTER (WHERE reason = 'bad_ts') AS n_bad_ts, count(*) FILTER (WHERE reason = 'bad_value') AS n_bad_value
  FROM classified GROUP BY file_name
)
SELECT coalesce(f.file_name, p.file_name) AS file_name, f.landed_at, f.gateway,
  coalesce(n_lines, 0) AS n_lines, coalesce(n_good, 0) AS n_good, coalesce(n_empty, 0) AS n_empty,
  coalesce(n_too_few_fields, 0) AS n_too_few_fields, coalesce(n_bad_ts, 0) AS n_bad_ts, coalesce(n_bad_value, 0) AS n_bad_value
FROM landing_files f FULL OUTER JOIN per_file p ON f.file_name = p.file_name
