-- Readings by the least watermark delay that keeps them, and how many need more than that.
WITH marked AS (
  SELECT 3 * floor(ts / 3)::BIGINT + 3 AS window_end,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM readings
), needed AS (
  SELECT greatest(coalesce(latest - window_end + 1, 0), 0) AS delay, count(*) AS n_rows FROM marked GROUP BY 1
), summed AS (
  SELECT delay, n_rows, (sum(n_rows) OVER () - sum(n_rows) OVER (ORDER BY delay))::BIGINT AS n_lost,
    sum(n_rows) OVER () AS n_total
  FROM needed
)
SELECT delay, n_rows, n_lost, n_lost / n_total AS share_lost FROM summed
