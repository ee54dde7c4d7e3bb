-- Versions of members with activity, numbered by start date.
WITH h AS (
  SELECT DISTINCT user_id, name, yelping_since, useful, elite, average_stars, eff_dt, exp_dt FROM member_history
  WHERE user_id IN (SELECT user_id FROM member_activity WHERE user_id IS NOT NULL)
)
SELECT *, CAST(rank() OVER (PARTITION BY user_id ORDER BY eff_dt) AS INTEGER) AS version_no FROM h
