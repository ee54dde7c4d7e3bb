WITH d AS (SELECT DISTINCT * FROM member_history WHERE exp_dt IS NOT NULL), m AS (
  SELECT *, CASE WHEN eff_dt = lag(exp_dt) OVER w + 1
              AND lag(review_count) OVER w IS NOT DISTINCT FROM review_count
              AND lag(useful) OVER w IS NOT DISTINCT FROM useful
              AND lag(funny) OVER w IS NOT DISTINCT FROM funny
              AND lag(cool) OVER w IS NOT DISTINCT FROM cool
              AND lag(fans) OVER w IS NOT DISTINCT FROM fans
              AND lag(average_stars) OVER w IS NOT DISTINCT FROM average_stars
         THEN 0 ELSE 1 END AS starts
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY eff_dt, exp_dt)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY eff_dt, exp_dt) AS v FROM m
), e AS (
  SELECT *, last_value(exp_dt) OVER (PARTITION BY user_id, v ORDER BY eff_dt, exp_dt
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS v_end FROM n
)
SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date, eff_dt, v_end AS exp_dt FROM e WHERE starts = 1
