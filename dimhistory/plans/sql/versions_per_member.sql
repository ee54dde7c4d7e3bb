WITH d AS (SELECT DISTINCT * FROM member_history)
SELECT user_id, count(*) AS versions, min(eff_dt) AS first_eff_dt, max(exp_dt) AS last_exp_dt,
       coalesce(bool_or(exp_dt = DATE '2099-12-31'), false) AS is_active,
       count(*) FILTER (WHERE exp_dt = DATE '2099-12-31') AS active_versions
FROM d GROUP BY user_id
