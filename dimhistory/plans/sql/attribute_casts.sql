SELECT user_id, (CASE WHEN regexp_full_match(trim(yelping_since), '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND strftime(try_strptime(trim(yelping_since), '%d-%m-%Y'), '%d-%m-%Y') = trim(yelping_since) THEN CAST(try_strptime(trim(yelping_since), '%d-%m-%Y') AS DATE) END) AS yelping_since, CAST(average_stars AS FLOAT) AS average_stars FROM member_base
