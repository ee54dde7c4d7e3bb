WITH a AS (
  SELECT DISTINCT activity_id, user_id, kind, votes_useful, occurred_at FROM member_activity
  WHERE kind IN ('review', 'tip', 'compliment')
), m AS (
  SELECT CAST(last_day(x) AS DATE) AS month_end FROM range(DATE '2017-01-01', DATE '2018-11-01', INTERVAL 1 MONTH) t(x)
), f AS (
  SELECT user_id, CAST(last_day(min(occurred_at)) AS DATE) AS first_end FROM a GROUP BY user_id
), g AS (
  SELECT f.user_id, m.month_end FROM f JOIN m ON m.month_end >= f.first_end
)
SELECT g.user_id, g.month_end,
  count(a.activity_id) FILTER (WHERE a.kind = 'review') AS reviews,
  count(a.activity_id) FILTER (WHERE a.kind = 'tip') AS tips,
  count(a.activity_id) FILTER (WHERE a.kind = 'compliment') AS compliments,
  CAST(coalesce(sum(a.votes_useful), 0) AS BIGINT) AS useful_votes
FROM g LEFT JOIN a ON a.user_id IS NOT DISTINCT FROM g.user_id AND a.occurred_at < g.month_end + 1
GROUP BY g.user_id, g.month_end
