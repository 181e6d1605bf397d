-- Per sensor and 3 s window, the reading with the least value; the later arrival wins a tie.
SELECT sensor, 3 * floor(ts / 3)::BIGINT AS window_start,
  arg_min(seq, (value, -seq)) AS seq, arg_min(ts, (value, -seq)) AS ts, min(value) AS value
FROM readings WHERE value IS NOT NULL
GROUP BY sensor, window_start
