WITH k AS (SELECT user_id, count(*) AS n FROM member_base WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, yelping_since, 'null_key' AS reason FROM member_base WHERE user_id IS NULL
UNION ALL SELECT b.user_id, b.yelping_since, 'repeated_key' FROM member_base b JOIN k ON b.user_id = k.user_id WHERE k.n >= 2
UNION ALL SELECT user_id, yelping_since, 'bad_date' FROM member_base WHERE yelping_since IS NOT NULL AND (CASE WHEN regexp_full_match(trim(yelping_since), '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND strftime(try_strptime(trim(yelping_since), '%d-%m-%Y'), '%d-%m-%Y') = trim(yelping_since) THEN CAST(try_strptime(trim(yelping_since), '%d-%m-%Y') AS DATE) END) IS NULL
