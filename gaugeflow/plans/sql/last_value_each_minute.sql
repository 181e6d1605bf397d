-- Last known value per sensor at every full minute, from readings less than 300 seconds old.
WITH fits AS (
  SELECT sensor, seq, ts, value, unnest(range(0, 5)) * 60 + ts + ((-ts % 60) + 60) % 60 AS minute
  FROM readings WHERE value IS NOT NULL
)
SELECT sensor, minute, arg_max(value, (ts, seq)) AS value, minute - max(ts) AS age
FROM fits WHERE minute - 300 < ts GROUP BY sensor, minute
