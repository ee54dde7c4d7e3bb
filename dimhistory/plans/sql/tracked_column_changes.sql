WITH s AS (
  SELECT DISTINCT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date FROM member_snapshot
), bad AS (
  SELECT snapshot_date, user_id FROM s GROUP BY ALL HAVING count(*) >= 2
), runs AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS m FROM (SELECT DISTINCT snapshot_date FROM member_snapshot)
), c AS (
  SELECT s.* REPLACE (CAST(s.snapshot_date AS DATE) AS snapshot_date), runs.m FROM s JOIN runs USING (snapshot_date)
  WHERE s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.snapshot_date = s.snapshot_date AND b.user_id = s.user_id)
), pairs_c AS (SELECT * FROM c), pairs_p AS (SELECT * FROM c),
ch AS (
  SELECT c.snapshot_date AS run_date, 'review_count' AS column_name, (c.review_count IS DISTINCT FROM p.review_count) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'useful' AS column_name, (c.useful IS DISTINCT FROM p.useful) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'funny' AS column_name, (c.funny IS DISTINCT FROM p.funny) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'cool' AS column_name, (c.cool IS DISTINCT FROM p.cool) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'fans' AS column_name, (c.fans IS DISTINCT FROM p.fans) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'average_stars' AS column_name, (c.average_stars IS DISTINCT FROM p.average_stars) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_hot' AS column_name, (c.compliment_hot IS DISTINCT FROM p.compliment_hot) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_more' AS column_name, (c.compliment_more IS DISTINCT FROM p.compliment_more) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_profile' AS column_name, (c.compliment_profile IS DISTINCT FROM p.compliment_profile) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_cute' AS column_name, (c.compliment_cute IS DISTINCT FROM p.compliment_cute) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_list' AS column_name, (c.compliment_list IS DISTINCT FROM p.compliment_list) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_cool' AS column_name, (c.compliment_cool IS DISTINCT FROM p.compliment_cool) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_funny' AS column_name, (c.compliment_funny IS DISTINCT FROM p.compliment_funny) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_writer' AS column_name, (c.compliment_writer IS DISTINCT FROM p.compliment_writer) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_photos' AS column_name, (c.compliment_photos IS DISTINCT FROM p.compliment_photos) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_note' AS column_name, (c.compliment_note IS DISTINCT FROM p.compliment_note) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
  UNION ALL SELECT c.snapshot_date AS run_date, 'compliment_plain' AS column_name, (c.compliment_plain IS DISTINCT FROM p.compliment_plain) AS ch FROM pairs_c c JOIN pairs_p p ON c.user_id = p.user_id AND c.m = p.m + 1
), grid AS (
  SELECT CAST(r.snapshot_date AS DATE) AS run_date, t.column_name FROM runs r,
    (SELECT unnest(['review_count', 'useful', 'funny', 'cool', 'fans', 'average_stars', 'compliment_hot', 'compliment_more', 'compliment_profile', 'compliment_cute', 'compliment_list', 'compliment_cool', 'compliment_funny', 'compliment_writer', 'compliment_photos', 'compliment_note', 'compliment_plain']) AS column_name) t WHERE r.m > 1
)
SELECT g.run_date, g.column_name, CAST(count(*) FILTER (WHERE ch.ch) AS BIGINT) AS changed_members
FROM grid g LEFT JOIN ch ON ch.run_date = g.run_date AND ch.column_name = g.column_name
GROUP BY ALL
