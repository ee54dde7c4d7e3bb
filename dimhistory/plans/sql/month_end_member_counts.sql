WITH m AS (
  SELECT CAST(last_day(x) AS DATE) AS month_end
  FROM range(DATE '2017-01-01', DATE '2018-05-01', INTERVAL 1 MONTH) t(x)
), d AS (SELECT DISTINCT * FROM member_history WHERE exp_dt IS NOT NULL)
SELECT m.month_end, count(DISTINCT d.user_id) AS members,
       count(d.user_id) AS versions
FROM m LEFT JOIN d ON d.eff_dt <= m.month_end AND m.month_end <= d.exp_dt
GROUP BY m.month_end
