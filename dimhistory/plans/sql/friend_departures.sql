WITH dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous,
    lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next
  FROM (SELECT DISTINCT snapshot_date FROM member_snapshot)
), members AS (
  SELECT DISTINCT snapshot_date, user_id FROM member_snapshot WHERE user_id IS NOT NULL
), friends AS (
  SELECT DISTINCT snapshot_date, user_id, trim(unnest(string_split(friends, ','))) AS friend
  FROM member_snapshot WHERE user_id IS NOT NULL AND friends IS NOT NULL AND trim(friends) <> 'None'
), lost AS (
  SELECT f.snapshot_date, f.user_id, count(*) AS lost_friends
  FROM friends f JOIN dates d USING (snapshot_date)
  JOIN members p ON p.snapshot_date = d.previous AND p.user_id = f.friend
  LEFT JOIN members now ON now.snapshot_date = f.snapshot_date AND now.user_id = f.friend
  WHERE now.user_id IS NULL GROUP BY ALL
)
SELECT m.snapshot_date, coalesce(lost_friends, 0) AS lost_friends, count(*) AS members,
  count(*) FILTER (WHERE n.user_id IS NULL) AS departed
FROM members m JOIN dates d USING (snapshot_date)
LEFT JOIN lost l ON l.snapshot_date = m.snapshot_date AND l.user_id = m.user_id
LEFT JOIN members n ON n.snapshot_date = d.next AND n.user_id = m.user_id
WHERE d.previous IS NOT NULL AND d.next IS NOT NULL
GROUP BY ALL
