-- Watermark each reading meets on arrival (greatest earlier ts minus 1 s) and whether its 3 s window had closed.
WITH marked AS (
  SELECT seq, sensor, ts,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark,
    3 * floor(ts / 3)::BIGINT + 3 AS window_end
  FROM readings
)
SELECT seq, sensor, ts, watermark, window_end, coalesce(window_end <= watermark, false) AS late FROM marked
