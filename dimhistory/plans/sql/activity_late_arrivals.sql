WITH a AS (SELECT DISTINCT activity_id, occurred_at, received_at FROM member_activity)
SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month, count(*) AS activities,
  count(*) FILTER (WHERE received_at >= CAST(date_trunc('month', occurred_at) + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP)) AS late,
  CAST(max(floor(epoch(received_at - occurred_at) / 86400)) AS INTEGER) AS max_delay_days
FROM a GROUP BY 1
