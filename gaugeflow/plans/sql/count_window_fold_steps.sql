-- Each count-window fold step (groups of 3): the accumulator before a reading and the reading itself.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY seq) - 1 AS r FROM readings
), grouped AS (
  SELECT *, r // 3 AS group_no, r % 3 AS pos FROM ranked
)
SELECT seq, sensor, group_no,
  first_value(ts) OVER (PARTITION BY sensor, group_no ORDER BY seq) AS acc_ts,
  sum(value) OVER (PARTITION BY sensor, group_no ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS acc_value,
  ts AS in_ts, value AS in_value
FROM grouped
QUALIFY pos > 0
