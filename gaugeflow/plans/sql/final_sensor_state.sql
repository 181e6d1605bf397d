-- Final running state per sensor after all readings.
SELECT sensor, arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts, max(seq) AS last_seq,
  count(*) AS n_rows, count(value) AS n_values, sum(value) AS sum_value, min(value) AS min_value, max(value) AS max_value
FROM readings GROUP BY sensor
