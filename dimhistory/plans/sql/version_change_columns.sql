-- Tracked columns that changed from each member's previous version.
WITH d AS (
  SELECT DISTINCT user_id, eff_dt, review_count, useful, funny, cool, fans, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_cool, compliment_funny, compliment_writer, compliment_photos FROM member_history WHERE exp_dt IS NOT NULL
), c AS (
  SELECT user_id, eff_dt, row_number() OVER w AS rn, list_filter([
    CASE WHEN average_stars IS DISTINCT FROM lag(average_stars) OVER w THEN 'average_stars' END,
    CASE WHEN compliment_cool IS DISTINCT FROM lag(compliment_cool) OVER w THEN 'compliment_cool' END,
    CASE WHEN compliment_cute IS DISTINCT FROM lag(compliment_cute) OVER w THEN 'compliment_cute' END,
    CASE WHEN compliment_funny IS DISTINCT FROM lag(compliment_funny) OVER w THEN 'compliment_funny' END,
    CASE WHEN compliment_hot IS DISTINCT FROM lag(compliment_hot) OVER w THEN 'compliment_hot' END,
    CASE WHEN compliment_list IS DISTINCT FROM lag(compliment_list) OVER w THEN 'compliment_list' END,
    CASE WHEN compliment_more IS DISTINCT FROM lag(compliment_more) OVER w THEN 'compliment_more' END,
    CASE WHEN compliment_photos IS DISTINCT FROM lag(compliment_photos) OVER w THEN 'compliment_photos' END,
    CASE WHEN compliment_profile IS DISTINCT FROM lag(compliment_profile) OVER w THEN 'compliment_profile' END,
    CASE WHEN compliment_writer IS DISTINCT FROM lag(compliment_writer) OVER w THEN 'compliment_writer' END,
    CASE WHEN cool IS DISTINCT FROM lag(cool) OVER w THEN 'cool' END,
    CASE WHEN fans IS DISTINCT FROM lag(fans) OVER w THEN 'fans' END,
    CASE WHEN funny IS DISTINCT FROM lag(funny) OVER w THEN 'funny' END,
    CASE WHEN review_count IS DISTINCT FROM lag(review_count) OVER w THEN 'review_count' END,
    CASE WHEN useful IS DISTINCT FROM lag(useful) OVER w THEN 'useful' END], lambda x: x IS NOT NULL) AS changed_columns
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY eff_dt)
)
SELECT user_id, eff_dt, changed_columns FROM c WHERE rn > 1
