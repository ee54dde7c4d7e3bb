WITH d AS (
  SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date, count(*) AS copies FROM member_snapshot GROUP BY ALL
), g AS (
  SELECT snapshot_date, user_id, sum(copies) AS row_count, count(*) AS distinct_rows FROM d GROUP BY ALL
)
SELECT snapshot_date, user_id,
  CASE WHEN user_id IS NULL THEN 'null_key' WHEN distinct_rows >= 2 THEN 'conflicting_rows' ELSE 'repeated_rows' END AS reason,
  CAST(row_count AS BIGINT) AS row_count, distinct_rows
FROM g WHERE row_count >= 2 OR user_id IS NULL
