-- Initial load of 2018-05-31, then the merge of the clean snapshot of 2018-06-30.
WITH s0_all AS (
  SELECT DISTINCT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date FROM member_snapshot WHERE snapshot_date = '2018-05-31'
), s0_bad AS (
  SELECT user_id FROM s0_all GROUP BY user_id HAVING count(*) >= 2
), s0 AS (
  SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, CAST(snapshot_date AS DATE) AS snapshot_date FROM s0_all x
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s0_bad b WHERE b.user_id = x.user_id)
),
s_all AS (
  SELECT DISTINCT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date FROM member_snapshot WHERE snapshot_date = '2018-06-30'
), s_bad AS (
  SELECT user_id FROM s_all GROUP BY user_id HAVING count(*) >= 2
), s AS (
  SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, CAST(snapshot_date AS DATE) AS snapshot_date FROM s_all x
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_bad b WHERE b.user_id = x.user_id)
),
h AS (SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date, DATE '2018-05-31' AS eff_dt, DATE '2099-12-31' AS exp_dt FROM s0)
SELECT h.* FROM h JOIN s ON h.user_id = s.user_id
WHERE h.review_count IS NOT DISTINCT FROM s.review_count
      AND h.useful IS NOT DISTINCT FROM s.useful
      AND h.funny IS NOT DISTINCT FROM s.funny
      AND h.cool IS NOT DISTINCT FROM s.cool
      AND h.fans IS NOT DISTINCT FROM s.fans
      AND h.average_stars IS NOT DISTINCT FROM s.average_stars
      AND h.compliment_hot IS NOT DISTINCT FROM s.compliment_hot
      AND h.compliment_more IS NOT DISTINCT FROM s.compliment_more
      AND h.compliment_profile IS NOT DISTINCT FROM s.compliment_profile
      AND h.compliment_cute IS NOT DISTINCT FROM s.compliment_cute
      AND h.compliment_list IS NOT DISTINCT FROM s.compliment_list
      AND h.compliment_cool IS NOT DISTINCT FROM s.compliment_cool
      AND h.compliment_funny IS NOT DISTINCT FROM s.compliment_funny
      AND h.compliment_writer IS NOT DISTINCT FROM s.compliment_writer
      AND h.compliment_photos IS NOT DISTINCT FROM s.compliment_photos
UNION ALL
SELECT h.user_id, h.name, h.review_count, h.yelping_since, h.friends, h.useful, h.funny, h.cool, h.fans, h.elite, h.average_stars, h.compliment_hot, h.compliment_more, h.compliment_profile, h.compliment_cute, h.compliment_list, h.compliment_note, h.compliment_plain, h.compliment_cool, h.compliment_funny, h.compliment_writer, h.compliment_photos, h.snapshot_date, h.eff_dt, DATE '2018-06-29' AS exp_dt
FROM h LEFT JOIN s ON h.user_id = s.user_id
WHERE s.user_id IS NULL OR NOT (h.review_count IS NOT DISTINCT FROM s.review_count
      AND h.useful IS NOT DISTINCT FROM s.useful
      AND h.funny IS NOT DISTINCT FROM s.funny
      AND h.cool IS NOT DISTINCT FROM s.cool
      AND h.fans IS NOT DISTINCT FROM s.fans
      AND h.average_stars IS NOT DISTINCT FROM s.average_stars
      AND h.compliment_hot IS NOT DISTINCT FROM s.compliment_hot
      AND h.compliment_more IS NOT DISTINCT FROM s.compliment_more
      AND h.compliment_profile IS NOT DISTINCT FROM s.compliment_profile
      AND h.compliment_cute IS NOT DISTINCT FROM s.compliment_cute
      AND h.compliment_list IS NOT DISTINCT FROM s.compliment_list
      AND h.compliment_cool IS NOT DISTINCT FROM s.compliment_cool
      AND h.compliment_funny IS NOT DISTINCT FROM s.compliment_funny
      AND h.compliment_writer IS NOT DISTINCT FROM s.compliment_writer
      AND h.compliment_photos IS NOT DISTINCT FROM s.compliment_photos)
UNION ALL
SELECT s.user_id, s.name, s.review_count, s.yelping_since, s.friends, s.useful, s.funny, s.cool, s.fans, s.elite, s.average_stars, s.compliment_hot, s.compliment_more, s.compliment_profile, s.compliment_cute, s.compliment_list, s.compliment_note, s.compliment_plain, s.compliment_cool, s.compliment_funny, s.compliment_writer, s.compliment_photos, s.snapshot_date, DATE '2018-06-30' AS eff_dt, DATE '2099-12-31' AS exp_dt
FROM s LEFT JOIN h ON h.user_id = s.user_id
WHERE h.user_id IS NULL OR NOT (h.review_count IS NOT DISTINCT FROM s.review_count
      AND h.useful IS NOT DISTINCT FROM s.useful
      AND h.funny IS NOT DISTINCT FROM s.funny
      AND h.cool IS NOT DISTINCT FROM s.cool
      AND h.fans IS NOT DISTINCT FROM s.fans
      AND h.average_stars IS NOT DISTINCT FROM s.average_stars
      AND h.compliment_hot IS NOT DISTINCT FROM s.compliment_hot
      AND h.compliment_more IS NOT DISTINCT FROM s.compliment_more
      AND h.compliment_profile IS NOT DISTINCT FROM s.compliment_profile
      AND h.compliment_cute IS NOT DISTINCT FROM s.compliment_cute
      AND h.compliment_list IS NOT DISTINCT FROM s.compliment_list
      AND h.compliment_cool IS NOT DISTINCT FROM s.compliment_cool
      AND h.compliment_funny IS NOT DISTINCT FROM s.compliment_funny
      AND h.compliment_writer IS NOT DISTINCT FROM s.compliment_writer
      AND h.compliment_photos IS NOT DISTINCT FROM s.compliment_photos)
