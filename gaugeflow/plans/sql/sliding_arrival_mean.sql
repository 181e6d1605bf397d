-- Per sensor, mean over 3 s windows of arrival time sliding every second, with the last arrival's ts.
WITH base AS (
  SELECT *, floor(epoch_us(arrival_time) / 1000000)::BIGINT AS sec FROM readings WHERE value IS NOT NULL
), spread AS (
  SELECT b.*, b.sec - k AS s FROM base b, range(0, 3) t(k)
)
SELECT sensor, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3) * 1000000) AS window_end,
  arg_max(ts, seq) AS ts, avg(value) AS value, count(value) AS n
FROM spread GROUP BY sensor, s
