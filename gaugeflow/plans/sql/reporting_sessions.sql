-- Sessions of readings with no gap above 60 seconds per sensor, and the silence up to the next session.
WITH marked AS (
  SELECT sensor, ts, CASE WHEN ts - lag(ts) OVER w <= 60 THEN 0 ELSE 1 END AS opens
  FROM readings WINDOW w AS (PARTITION BY sensor ORDER BY ts)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY sensor ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
), sessions AS (
  SELECT sensor, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows FROM numbered GROUP BY sensor, session
)
SELECT *, lead(start_ts) OVER (PARTITION BY sensor ORDER BY start_ts) - end_ts AS silence FROM sessions
