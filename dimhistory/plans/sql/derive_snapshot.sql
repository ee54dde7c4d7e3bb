SELECT * REPLACE (CAST(3000 AS INTEGER) AS useful, CAST(20 AS INTEGER) AS fans, '2015,2016,2018' AS elite,
                  CAST(3.5 AS DOUBLE) AS average_stars), '2018-09-30' AS snapshot_date
FROM member_base
