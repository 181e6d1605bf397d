-- Every landed line with its parse result and, when malformed, the first failing reason.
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
