WITH d AS (SELECT DISTINCT * FROM member_history WHERE exp_dt IS NOT NULL), r AS (
  SELECT user_id, eff_dt, max(exp_dt) OVER (PARTITION BY user_id ORDER BY eff_dt, exp_dt
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e
  FROM d
)
SELECT user_id, e + 1 AS gap_start, eff_dt - 1 AS gap_end FROM r WHERE eff_dt > e + 1
