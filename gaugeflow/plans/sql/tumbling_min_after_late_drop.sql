-- Per sensor and 3 s window, the least-value reading after dropping rows late under a 1 s watermark.
WITH marked AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark
  FROM readings
), kept AS (
  SELECT * FROM marked WHERE watermark IS NULL OR 3 * floor(ts / 3)::BIGINT + 3 > watermark
)
SELECT sensor, 3 * floor(ts / 3)::BIGINT AS window_start,
  arg_min(seq, (value, -seq)) AS seq, arg_min(ts, (value, -seq)) AS ts, min(value) AS value
FROM kept WHERE value IS NOT NULL
GROUP BY sensor, window_start
