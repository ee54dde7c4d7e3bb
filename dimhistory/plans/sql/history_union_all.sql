SELECT * FROM member_history
UNION ALL
SELECT user_id, name, review_count, yelping_since, friends, useful, funny, cool, fans, elite, average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos, CAST(snapshot_date AS DATE) AS snapshot_date, DATE '2018-05-31' AS eff_dt, DATE '2099-12-31' AS exp_dt
FROM member_snapshot WHERE snapshot_date = '2018-05-31'
