-- Running max of values per sensor in arrival order, with the timestamp of the sensor's first reading.
SELECT seq, first_value(ts) OVER (PARTITION BY sensor ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ts, sensor,
       max(value) OVER (PARTITION BY sensor ORDER BY seq ROWS UNBOUNDED PRECEDING) AS value
FROM readings
