SELECT DISTINCT user_id, name, review_count, fans, average_stars, eff_dt, exp_dt FROM member_history
WHERE eff_dt <= DATE '2018-03-15' AND exp_dt >= DATE '2018-03-15'
