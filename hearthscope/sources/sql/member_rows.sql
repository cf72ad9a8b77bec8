-- One row per listed member of an eligible household row.
SELECT household_id, snapshot_month, household_size, home_state, household_members, ifa
FROM (SELECT *, unnest(household_members) AS ifa FROM households)
WHERE country = 'MY' AND household_size BETWEEN 1 AND 9 AND household_id IS NOT NULL AND ifa IS NOT NULL
