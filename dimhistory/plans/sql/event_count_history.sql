-- Daily distinct events per (user, event type), kept as versions by gaps and islands.
WITH d AS (
  SELECT user_id, event_type, CAST(ts AS DATE) AS day, count(DISTINCT event_id) AS events FROM events
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL
    AND CAST(ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-30'
  GROUP BY ALL
), runs AS (
  SELECT CAST(x AS DATE) AS day, row_number() OVER (ORDER BY x) AS m
  FROM range(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY) t(x)
), c AS (
  SELECT d.*, runs.m FROM d JOIN runs ON d.day = runs.day
), marked AS (
  SELECT *, CASE WHEN lag(m) OVER w = m - 1 AND lag(events) OVER w = events THEN 0 ELSE 1 END AS opens
  FROM c WINDOW w AS (PARTITION BY user_id, event_type ORDER BY m)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id, event_type ORDER BY m) AS ver FROM marked
), spans AS (
  SELECT *, max(m) OVER (PARTITION BY user_id, event_type, ver) AS last_m FROM numbered
)
SELECT s.user_id, s.event_type, s.events, s.day AS eff_dt, coalesce(r.day - 1, DATE '2099-12-31') AS exp_dt
FROM spans s LEFT JOIN runs r ON r.m = s.last_m + 1
WHERE s.opens = 1
