-- Running sum of values per sensor in arrival order; each row keeps its own timestamp.
SELECT seq, ts, sensor, sum(value) OVER (PARTITION BY sensor ORDER BY seq ROWS UNBOUNDED PRECEDING) AS value
FROM readings
