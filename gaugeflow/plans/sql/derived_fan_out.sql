-- Each reading as is, plus a copy with "-F" appended to the sensor and 100 added to the value.
SELECT seq, false AS derived, ts, sensor, value FROM readings
UNION ALL
SELECT seq, true AS derived, ts, sensor || '-F' AS sensor, value + 100 AS value FROM readings
