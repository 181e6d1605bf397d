-- Readings more than 10 spreads away from the level of the 20 usable readings before them.
WITH usable AS (
  SELECT seq, sensor, ts, value FROM readings WHERE value IS NOT NULL AND isfinite(value)
), recent AS (
  SELECT *, list(value) OVER (PARTITION BY sensor ORDER BY seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS history FROM usable
), levels AS (
  SELECT *, list_sort(history) AS h FROM recent WHERE len(history) = 20
), centred AS (
  SELECT *, (h[10] + h[11]) / 2 AS level, list_sort(list_transform(h, lambda x: abs(x - (h[10] + h[11]) / 2))) AS d FROM levels
)
SELECT seq, sensor, ts, value, level, (d[10] + d[11]) / 2 AS spread FROM centred
WHERE abs(value - level) > 10 * ((d[10] + d[11]) / 2)
