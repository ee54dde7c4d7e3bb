-- Clean snapshot of 2018-05-31 loaded as active versions.
WITH s_all AS (
  SELECT DISTINCT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date FROM member_snapshot WHERE snapshot_date = '2018-05-31'
), s_bad AS (
  SELECT user_id FROM s_all GROUP BY user_id HAVING count(*) >= 2
), s AS (
  SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, CAST(snapshot_date AS DATE) AS snapshot_date FROM s_all x
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_bad b WHERE b.user_id = x.user_id)
)
SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date, DATE '2018-05-31' AS eff_dt, DATE '2099-12-31' AS exp_dt FROM s
