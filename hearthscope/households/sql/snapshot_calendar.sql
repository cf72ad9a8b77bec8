-- The country's snapshots in order, each with the one that follows it.
SELECT snapshot_month,
       row_number() OVER (ORDER BY snapshot_month) AS snapshot_no,
       lead(snapshot_month) OVER (ORDER BY snapshot_month) AS next_snapshot
FROM households
WHERE country = 'MY'
GROUP BY snapshot_month
