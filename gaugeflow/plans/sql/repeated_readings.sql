-- Readings delivered more than once: same ts, sensor and value (nulls and NaN each match) under several offsets.
SELECT sensor, ts, value, count(*) AS n_copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM readings
GROUP BY sensor, ts, value
HAVING count(*) > 1
