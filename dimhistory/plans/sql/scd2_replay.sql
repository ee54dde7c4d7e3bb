-- Gaps and islands over the clean snapshots of every date.
WITH s AS (
  SELECT DISTINCT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date FROM member_snapshot
), bad AS (
  SELECT snapshot_date, user_id FROM s GROUP BY snapshot_date, user_id HAVING count(*) >= 2
), runs AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS m
  FROM (SELECT DISTINCT snapshot_date FROM member_snapshot)
), c AS (
  SELECT s.*, runs.m FROM s JOIN runs ON s.snapshot_date = runs.snapshot_date
  WHERE s.user_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM bad b WHERE b.snapshot_date = s.snapshot_date AND b.user_id = s.user_id)
), marked AS (
  SELECT *, CASE WHEN lag(m) OVER w = m - 1
                  AND lag(review_count) OVER w IS NOT DISTINCT FROM review_count
                  AND lag(useful) OVER w IS NOT DISTINCT FROM useful
                  AND lag(funny) OVER w IS NOT DISTINCT FROM funny
                  AND lag(cool) OVER w IS NOT DISTINCT FROM cool
                  AND lag(fans) OVER w IS NOT DISTINCT FROM fans
                  AND lag(average_stars) OVER w IS NOT DISTINCT FROM average_stars
                  AND lag(compliment_hot) OVER w IS NOT DISTINCT FROM compliment_hot
                  AND lag(compliment_more) OVER w IS NOT DISTINCT FROM compliment_more
                  AND lag(compliment_profile) OVER w IS NOT DISTINCT FROM compliment_profile
                  AND lag(compliment_cute) OVER w IS NOT DISTINCT FROM compliment_cute
                  AND lag(compliment_list) OVER w IS NOT DISTINCT FROM compliment_list
                  AND lag(compliment_cool) OVER w IS NOT DISTINCT FROM compliment_cool
                  AND lag(compliment_funny) OVER w IS NOT DISTINCT FROM compliment_funny
                  AND lag(compliment_writer) OVER w IS NOT DISTINCT FROM compliment_writer
                  AND lag(compliment_photos) OVER w IS NOT DISTINCT FROM compliment_photos
             THEN 0 ELSE 1 END AS opens
  FROM c WINDOW w AS (PARTITION BY user_id ORDER BY m)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY m) AS ver FROM marked
), spans AS (
  SELECT *, max(m) OVER (PARTITION BY user_id, ver) AS last_m FROM numbered
)
SELECT x.user_id, x.name, x.review_count, x.yelping_since, x.friends, x.useful, x.funny, x.cool, x.fans, x.elite, x.average_stars, x.compliment_hot, x.compliment_more, x.compliment_profile, x.compliment_cute, x.compliment_list, x.compliment_note, x.compliment_plain, x.compliment_cool, x.compliment_funny, x.compliment_writer, x.compliment_photos, CAST(x.snapshot_date AS DATE) AS snapshot_date, CAST(x.snapshot_date AS DATE) AS eff_dt,
       coalesce(CAST(r.snapshot_date AS DATE) - 1, DATE '2099-12-31') AS exp_dt
FROM spans x LEFT JOIN runs r ON r.m = x.last_m + 1
WHERE x.opens = 1
