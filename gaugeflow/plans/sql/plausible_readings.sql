-- Readings whose value is present, finite and not the -999 sentinel.
SELECT seq, ts, sensor, value FROM readings
WHERE value IS NOT NULL AND isfinite(value) AND value <> -999
