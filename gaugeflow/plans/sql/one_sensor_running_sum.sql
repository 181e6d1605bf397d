-- Running sum of sensor1's readings in arrival order.
SELECT seq, ts, sensor, sum(value) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS value
FROM readings WHERE sensor = 'sensor1'
