-- Readings of sensor1, matched exactly.
SELECT seq, ts, sensor, value FROM readings WHERE sensor = 'sensor1'
