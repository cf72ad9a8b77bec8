SELECT country, household_id, household_size, home_state,
       len(household_members)::INT AS n_members,
       min(snapshot_month) OVER household AS first_snapshot,
       snapshot_month AS last_snapshot,
       count(DISTINCT snapshot_month) OVER household AS n_snapshots,
       snapshot_month = max(snapshot_month) OVER (PARTITION BY country) AS is_active
FROM households
WHERE household_id IS NOT NULL
WINDOW household AS (PARTITION BY country, household_id)
QUALIFY row_number() OVER (
    PARTITION BY country, household_id
    ORDER BY snapshot_month DESC, household_size DESC NULLS LAST, n_members DESC NULLS LAST, home_state NULLS LAST
) = 1
