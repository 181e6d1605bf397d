-- Sums of consecutive groups of 3 per resulting sensor name over readings and their derived copies.
WITH fanned AS (
  SELECT seq, false AS derived, ts, sensor, value FROM readings
  UNION ALL
  SELECT seq, true AS derived, ts, sensor || '-F', value + 100 FROM readings
), ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY sensor ORDER BY seq, derived) - 1) // 3 AS group_no FROM fanned
)
SELECT sensor, group_no, arg_min(ts, (seq, derived)) AS ts, sum(value) AS value
FROM ranked GROUP BY sensor, group_no HAVING count(*) = 3
