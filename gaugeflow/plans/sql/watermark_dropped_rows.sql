-- Readings whose 3 s window had closed under a 1 s watermark when they arrived.
WITH marked AS (
  SELECT seq, sensor, ts, value,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark,
    3 * floor(ts / 3)::BIGINT + 3 AS window_end
  FROM readings
)
SELECT seq, sensor, ts, value, watermark, window_end, watermark - ts AS behind FROM marked WHERE window_end <= watermark
