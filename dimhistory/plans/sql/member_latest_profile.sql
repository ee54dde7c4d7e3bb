WITH d AS (
  SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, snapshot_date, max(loaded_at) AS loaded_at FROM member_snapshot WHERE user_id IS NOT NULL
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC, loaded_at DESC,
                                review_count DESC NULLS LAST) AS rn FROM d
)
SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, CAST(snapshot_date AS DATE) AS snapshot_date, CAST(snapshot_date AS DATE) = DATE '2018-10-31' AS present_in_last
FROM r WHERE rn = 1
