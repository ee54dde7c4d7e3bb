WITH c AS (
  SELECT user_id, eff_dt, exp_dt, count(*) AS n FROM (SELECT DISTINCT * FROM member_history) GROUP BY ALL
), raw AS (
  SELECT user_id, eff_dt, exp_dt, count(*) AS n FROM member_history GROUP BY ALL
)
SELECT user_id, eff_dt, exp_dt, 'repeated_row' AS reason, n AS row_count FROM raw WHERE n > 1
UNION ALL SELECT user_id, eff_dt, exp_dt, 'null_exp_dt', 1 FROM c WHERE exp_dt IS NULL
UNION ALL SELECT user_id, eff_dt, exp_dt, 'exp_before_eff', 1 FROM c WHERE exp_dt < eff_dt
UNION ALL SELECT user_id, eff_dt, exp_dt, 'many_active', 1 FROM c x WHERE exp_dt = DATE '2099-12-31'
  AND (SELECT count(*) FROM c y WHERE y.user_id = x.user_id AND y.exp_dt = DATE '2099-12-31') >= 2
UNION ALL SELECT user_id, eff_dt, exp_dt, 'overlap', 1 FROM c x WHERE exp_dt IS NOT NULL
  AND EXISTS (SELECT 1 FROM c y WHERE y.user_id = x.user_id AND y.exp_dt IS NOT NULL
              AND NOT (y.eff_dt = x.eff_dt AND y.exp_dt = x.exp_dt)
              AND greatest(x.eff_dt, y.eff_dt) <= least(x.exp_dt, y.exp_dt))
