SELECT * REPLACE (DATE '2018-05-30' AS exp_dt) FROM member_history WHERE exp_dt = DATE '2099-12-31'
