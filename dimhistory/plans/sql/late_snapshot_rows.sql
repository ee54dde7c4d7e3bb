WITH p AS (
  SELECT snapshot_date, count(*) AS row_count, max(loaded_at) AS max_loaded_at FROM member_snapshot GROUP BY 1
)
SELECT p.snapshot_date, p.row_count,
  (SELECT count(*) FROM member_snapshot x WHERE x.snapshot_date = p.snapshot_date
     AND x.loaded_at > (SELECT min(loaded_at) FROM member_snapshot y WHERE y.snapshot_date > p.snapshot_date)) AS late_rows,
  p.max_loaded_at
FROM p
