-- Running count, sum, minimum and maximum per sensor in arrival order, one row per reading.
SELECT seq, sensor, ts,
  first_value(ts) OVER w AS first_ts, count(*) OVER w AS n_rows, count(value) OVER w AS n_values,
  sum(value) OVER w AS sum_value, min(value) OVER w AS min_value, max(value) OVER w AS max_value
FROM readings
WINDOW w AS (PARTITION BY sensor ORDER BY seq ROWS UNBOUNDED PRECEDING)
