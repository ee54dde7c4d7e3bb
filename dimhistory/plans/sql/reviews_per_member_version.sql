WITH r AS (
  SELECT DISTINCT activity_id, user_id, stars, occurred_at FROM member_activity WHERE kind = 'review'
), v AS (
  SELECT DISTINCT user_id, eff_dt, exp_dt FROM member_history WHERE exp_dt IS NOT NULL
)
SELECT v.user_id, v.eff_dt, count(r.activity_id) AS reviews, avg(r.stars) AS avg_stars
FROM v LEFT JOIN r ON r.user_id = v.user_id AND v.eff_dt <= CAST(r.occurred_at AS DATE) AND CAST(r.occurred_at AS DATE) <= v.exp_dt
GROUP BY v.user_id, v.eff_dt
