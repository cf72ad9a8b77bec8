WITH matches AS (
    SELECT snapshot_month, household_id, segment
    FROM member_rows m
    JOIN load_age_bands b USING (ifa)
    JOIN life_stage_rules r ON r.age_band = b.age_band AND m.household_size BETWEEN r.min_size AND r.max_size
    QUALIFY priority IS NULL OR priority = min(priority) OVER (PARTITION BY snapshot_month, household_id)
), standings AS (
    SELECT snapshot_month, household_id,
           coalesce(string_agg(DISTINCT segment, '+' ORDER BY segment), 'unsegmented') AS standing
    FROM member_rows LEFT JOIN matches USING (snapshot_month, household_id)
    GROUP BY snapshot_month, household_id
), moves AS (
    SELECT c.snapshot_month AS from_snapshot, c.next_snapshot AS to_snapshot,
           coalesce(max(standing) FILTER (s.snapshot_month = c.snapshot_month), 'absent') AS from_standing,
           coalesce(max(standing) FILTER (s.snapshot_month = c.next_snapshot), 'absent') AS to_standing
    FROM snapshot_calendar c
    JOIN standings s ON s.snapshot_month IN (c.snapshot_month, c.next_snapshot)
    WHERE c.next_snapshot IS NOT NULL
    GROUP BY c.snapshot_month, c.next_snapshot, household_id
)
SELECT from_snapshot, to_snapshot, from_standing, to_standing, count(*) AS n_households
FROM moves
GROUP BY ALL
