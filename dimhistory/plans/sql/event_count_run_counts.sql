-- Per day of the thirty-day event replay: pairs new, changed, unchanged and deleted, and versions so far.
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
  SELECT *, lag(m) OVER w AS pm, lag(m) OVER w = m - 1 AND lag(events) OVER w = events AS same,
         lead(m) OVER w AS nm
  FROM c WINDOW w AS (PARTITION BY user_id, event_type ORDER BY m)
)
SELECT r.day AS run_date,
  (SELECT count(*) FROM marked x WHERE x.m = r.m AND (x.pm IS NULL OR x.pm <> x.m - 1)) AS new_keys,
  (SELECT count(*) FROM marked x WHERE x.m = r.m AND x.pm = x.m - 1 AND NOT x.same) AS changed_keys,
  (SELECT count(*) FROM marked x WHERE x.m = r.m AND x.same) AS unchanged_keys,
  (SELECT count(*) FROM marked x WHERE x.m = r.m - 1 AND (x.nm IS NULL OR x.nm <> x.m + 1)) AS deleted_keys,
  (SELECT count(*) FROM marked x WHERE x.m <= r.m AND NOT coalesce(x.same, false)) AS history_rows
FROM runs r
