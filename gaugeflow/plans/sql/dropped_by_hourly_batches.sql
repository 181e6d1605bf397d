-- Readings dropped when each hour of arrivals is one micro-batch: their 3-second window closed with an earlier one.
WITH batches AS (
  SELECT date_trunc('hour', arrival_time) AS hour, max(ts) AS greatest FROM readings GROUP BY 1
), started AS (
  SELECT hour, max(greatest) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark FROM batches
), marked AS (
  SELECT *, lag(watermark) OVER (ORDER BY hour) AS closed FROM started
)
SELECT r.seq, r.sensor, r.ts, r.value, r.ts - r.ts % 3 + 3 AS window_end, m.watermark
FROM readings r JOIN marked m ON date_trunc('hour', r.arrival_time) = m.hour
WHERE r.ts - r.ts % 3 + 3 <= m.closed
