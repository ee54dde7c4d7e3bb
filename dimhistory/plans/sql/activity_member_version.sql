WITH a AS (
  SELECT DISTINCT activity_id, user_id, kind, occurred_at FROM member_activity
), v AS (
  SELECT DISTINCT user_id, eff_dt, exp_dt, review_count, fans, average_stars FROM member_history WHERE exp_dt IS NOT NULL
), m AS (
  SELECT a.*, v.eff_dt, v.review_count, v.fans, v.average_stars,
         row_number() OVER (PARTITION BY a.activity_id ORDER BY v.eff_dt DESC) AS rn
  FROM a LEFT JOIN v ON v.user_id = a.user_id AND v.eff_dt <= CAST(a.occurred_at AS DATE) AND CAST(a.occurred_at AS DATE) <= v.exp_dt
)
SELECT activity_id, user_id, kind, occurred_at, eff_dt AS version_eff_dt, review_count AS version_review_count,
       fans AS version_fans, average_stars AS version_average_stars FROM m WHERE rn = 1
