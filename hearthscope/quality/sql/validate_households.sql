SELECT *
FROM (
    SELECT country, snapshot_month, household_id, household_size, home_state,
           CASE
               WHEN coalesce(household_id, '') = '' THEN 'missing_id'
               WHEN coalesce(household_size, 0) NOT BETWEEN 1 AND 9 THEN 'size_out_of_range'
               WHEN coalesce(len(household_members), 0) = 0 THEN 'no_members'
               WHEN list_count(household_members) < len(household_members)
                 OR list_has_any(household_members, ['', '00000000-0000-0000-0000-000000000000']) THEN 'bad_member'
               WHEN list_unique(household_members) < len(household_members) THEN 'repeated_member'
               WHEN household_size <> len(household_members) THEN 'size_mismatch'
               WHEN count(DISTINCT (household_size, home_state, household_members))
                    OVER (PARTITION BY country, snapshot_month, household_id) > 1 THEN 'conflicting_rows'
           END AS reason
    FROM households
)
WHERE reason IS NOT NULL
