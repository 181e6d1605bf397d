-- Sums of consecutive groups of 3 readings per sensor in arrival order; incomplete groups give nothing.
WITH ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY sensor ORDER BY seq) - 1) // 3 AS group_no FROM readings
)
SELECT sensor, group_no, arg_min(ts, seq) AS ts, sum(value) AS value
FROM ranked GROUP BY sensor, group_no HAVING count(*) = 3
