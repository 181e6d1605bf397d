-- Running sums per resulting sensor name over readings and their derived copies.
WITH fanned AS (
  SELECT seq, false AS derived, ts, sensor, value FROM readings
  UNION ALL
  SELECT seq, true AS derived, ts, sensor || '-F', value + 100 FROM readings
)
SELECT seq, derived, ts, sensor,
  sum(value) OVER (PARTITION BY sensor ORDER BY seq, derived ROWS UNBOUNDED PRECEDING) AS value
FROM fanned
