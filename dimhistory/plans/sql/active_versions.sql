SELECT * FROM member_history WHERE exp_dt = DATE '2099-12-31'
