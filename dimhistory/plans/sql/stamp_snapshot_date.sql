SELECT *, '2018-07-31' AS snapshot_date FROM member_base
