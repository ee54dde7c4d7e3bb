-- Four snapshots derived from the base extract: join date parsed day-first, overrides per date.
WITH b AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(yelping_since), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
          AND strftime(try_strptime(trim(yelping_since), '%d-%m-%Y'), '%d-%m-%Y') = trim(yelping_since)
         THEN CAST(try_strptime(trim(yelping_since), '%d-%m-%Y') AS DATE) END AS yelping_since)
  FROM member_base
)
SELECT *, '2018-07-31' AS snapshot_date FROM b
UNION ALL
SELECT * REPLACE (CAST(10 AS INTEGER) AS fans, '2015,2016,2017' AS elite, CAST(4.5 AS DOUBLE) AS average_stars),
       '2018-08-31' FROM b
UNION ALL
SELECT * REPLACE (CAST(3000 AS INTEGER) AS useful, CAST(20 AS INTEGER) AS fans, '2015,2016,2018' AS elite,
                  CAST(3.5 AS DOUBLE) AS average_stars), '2018-09-30' FROM b
UNION ALL
SELECT * REPLACE (CAST(40 AS INTEGER) AS fans, '2015,2017,2018' AS elite, CAST(4.0 AS DOUBLE) AS average_stars),
       '2018-10-31' FROM b
