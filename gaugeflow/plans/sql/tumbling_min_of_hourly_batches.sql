-- Reading with the least value per sensor and 3-second window, when each hour of arrivals is one micro-batch.
WITH batches AS (
  SELECT date_trunc('hour', arrival_time) AS hour, max(ts) AS greatest FROM readings GROUP BY 1
), started AS (
  SELECT hour, max(greatest) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark FROM batches
), marked AS (
  SELECT *, lag(watermark) OVER (ORDER BY hour) AS closed FROM started
), ranked AS (
  SELECT r.*, r.ts - r.ts % 3 AS window_start,
    row_number() OVER (PARTITION BY sensor, r.ts - r.ts % 3 ORDER BY value, seq DESC) AS place
  FROM readings r JOIN marked m ON date_trunc('hour', r.arrival_time) = m.hour
  WHERE value IS NOT NULL AND (m.closed IS NULL OR r.ts - r.ts % 3 + 3 > m.closed)
)
SELECT sensor, window_start, seq, ts, value FROM ranked WHERE place = 1
