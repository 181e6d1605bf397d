-- Number, least, greatest and mean value of the well-formed lines per sensor and hour.
WITH pieces AS (
  SELECT *, string_split(line, ',') AS f FROM sensor_lines
), stripped AS (
  SELECT *, trim(f[1], E' \t\r') AS ts_text, f[2] AS sensor, trim(f[3], E' \t\r') AS value_text FROM pieces
), parsed AS (
  SELECT sensor, len(f) AS n_fields,
    CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN try_cast(ts_text AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity')
         THEN try_cast(value_text AS DOUBLE) END AS value
  FROM stripped
)
SELECT sensor, ts - (ts % 3600 + 3600) % 3600 AS window_start, count(*) AS n_rows,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM parsed WHERE n_fields >= 3 AND ts IS NOT NULL AND value IS NOT NULL
GROUP BY sensor, window_start
