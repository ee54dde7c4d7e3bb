SELECT user_id, name, review_count, yelping_since, useful, funny, cool, fans, elite, CAST(average_stars AS FLOAT) AS average_stars, compliment_hot, compliment_more, compliment_profile, compliment_cute, compliment_list, compliment_note, compliment_plain, compliment_cool, compliment_funny, compliment_writer, compliment_photos,
       CAST(snapshot_date AS DATE) AS proc_dt
FROM member_snapshot WHERE snapshot_date = '2018-06-30'
