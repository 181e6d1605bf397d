-- Per sensor, mean over 3 s windows of event time sliding every second, with the last arrival's ts.
WITH spread AS (
  SELECT r.*, r.ts - k AS window_start FROM readings r, range(0, 3) t(k) WHERE value IS NOT NULL
)
SELECT sensor, window_start, arg_max(ts, seq) AS ts, avg(value) AS value, count(value) AS n
FROM spread GROUP BY sensor, window_start
