-- Hourly figures per sensor after each hour of arrival that brought them readings.
WITH loaded AS (
  SELECT sensor, 3600 * floor(ts / 3600)::BIGINT AS window_start, date_trunc('hour', arrival_time) AS load, value FROM readings
), versions AS (
  SELECT DISTINCT sensor, window_start, load FROM loaded
), figures AS (
  SELECT v.sensor, v.window_start, v.load, count(*) AS n_rows, min(l.value) AS min_value, max(l.value) AS max_value,
    CASE WHEN bool_or(isnan(l.value)) OR (bool_or(l.value = 'Infinity') AND bool_or(l.value = '-Infinity')) THEN 'NaN'::DOUBLE
         WHEN bool_or(isinf(l.value)) THEN max(l.value) FILTER (isinf(l.value))
         ELSE avg(l.value) FILTER (isfinite(l.value)) END AS mean_value
  FROM versions v JOIN loaded l ON l.sensor = v.sensor AND l.window_start = v.window_start AND l.load <= v.load
  GROUP BY v.sensor, v.window_start, v.load
)
SELECT *, lead(load) OVER (PARTITION BY sensor, window_start ORDER BY load) AS superseded FROM figures
