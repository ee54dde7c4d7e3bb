WITH hd AS (
  SELECT DISTINCT * FROM member_history
), act AS (
  SELECT * FROM hd WHERE exp_dt = DATE '2099-12-31'
), bad_h AS (
  SELECT user_id FROM act GROUP BY user_id HAVING count(*) >= 2
  UNION SELECT user_id FROM hd WHERE exp_dt IS NULL
), sd_text AS (
  SELECT DISTINCT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date FROM member_snapshot WHERE snapshot_date = '2018-05-31'
), sd AS (
  SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, CAST(snapshot_date AS DATE) AS snapshot_date FROM sd_text
), bad_s AS (
  SELECT user_id FROM sd GROUP BY user_id HAVING count(*) >= 2
), ca AS (
  SELECT * FROM act x WHERE NOT EXISTS (SELECT 1 FROM bad_h b WHERE b.user_id = x.user_id)
), cs AS (
  SELECT * FROM sd x WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bad_s b WHERE b.user_id = x.user_id)
)
SELECT a.*, CASE WHEN s.user_id IS NULL THEN 'deleted' ELSE 'changed' END AS label
FROM ca a LEFT JOIN cs s ON a.user_id = s.user_id
WHERE NOT EXISTS (SELECT 1 FROM bad_s b WHERE b.user_id = a.user_id)
  AND (s.user_id IS NULL OR NOT (a.review_count IS NOT DISTINCT FROM s.review_count
      AND a.useful IS NOT DISTINCT FROM s.useful
      AND a.funny IS NOT DISTINCT FROM s.funny
      AND a.cool IS NOT DISTINCT FROM s.cool
      AND a.fans IS NOT DISTINCT FROM s.fans
      AND a.average_stars IS NOT DISTINCT FROM s.average_stars
      AND a.compliment_hot IS NOT DISTINCT FROM s.compliment_hot
      AND a.compliment_more IS NOT DISTINCT FROM s.compliment_more
      AND a.compliment_profile IS NOT DISTINCT FROM s.compliment_profile
      AND a.compliment_cute IS NOT DISTINCT FROM s.compliment_cute
      AND a.compliment_list IS NOT DISTINCT FROM s.compliment_list
      AND a.compliment_cool IS NOT DISTINCT FROM s.compliment_cool
      AND a.compliment_funny IS NOT DISTINCT FROM s.compliment_funny
      AND a.compliment_writer IS NOT DISTINCT FROM s.compliment_writer
      AND a.compliment_photos IS NOT DISTINCT FROM s.compliment_photos))
