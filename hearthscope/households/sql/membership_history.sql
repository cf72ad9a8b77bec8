WITH listed AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY household_id, ifa ORDER BY snapshot_no) AS stay
    FROM (SELECT DISTINCT household_id, ifa, snapshot_month FROM member_rows)
    JOIN snapshot_calendar USING (snapshot_month)
)
SELECT household_id, ifa, min(snapshot_month) AS valid_from,
       last(next_snapshot ORDER BY snapshot_no) AS valid_to, count(*) AS n_snapshots
FROM listed
GROUP BY household_id, ifa, stay
