WITH members AS (
    SELECT snapshot_date, user_id, min(CAST(loaded_at AS DATE)) AS first_day
    FROM member_snapshot
    WHERE user_id IS NOT NULL
    GROUP BY ALL
),
dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT snapshot_date FROM member_snapshot)
),
evenings AS (
    SELECT DISTINCT snapshot_date, previous, CAST(loaded_at AS DATE) AS load_day
    FROM member_snapshot JOIN dates USING (snapshot_date)
    WHERE previous IS NOT NULL
)
SELECT
    snapshot_date,
    load_day,
    (SELECT count(*) FROM members m WHERE m.snapshot_date = e.snapshot_date AND m.first_day <= e.load_day) AS arrived_members,
    (SELECT count(*) FROM members p WHERE p.snapshot_date = e.previous AND NOT EXISTS (
        SELECT 1 FROM members m
        WHERE m.snapshot_date = e.snapshot_date AND m.user_id = p.user_id AND m.first_day <= e.load_day)) AS missing_members,
    (SELECT count(*) FROM members p JOIN members m USING (user_id)
     WHERE p.snapshot_date = e.previous AND m.snapshot_date = e.snapshot_date AND m.first_day > e.load_day) AS false_departures
FROM evenings e
