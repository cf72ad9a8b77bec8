WITH latest AS (
    SELECT * FROM households QUALIFY snapshot_month = max(snapshot_month) OVER (PARTITION BY country)
), members AS (
    SELECT *
    FROM (SELECT *, unnest(household_members) AS ifa FROM latest)
    WHERE household_size BETWEEN 1 AND 9 AND household_id IS NOT NULL AND ifa IS NOT NULL
), matches AS (
    SELECT m.*, r.segment, r.priority
    FROM members m
    JOIN ages a USING (country, ifa)
    JOIN life_stage_rules r ON r.age_band = a.prediction AND m.household_size BETWEEN r.min_size AND r.max_size
    WHERE a.run_date LIKE '2021-09%'
), families AS (
    SELECT country, household_id, arg_min(segment, priority) AS segment
    FROM matches
    WHERE priority IS NOT NULL
    GROUP BY country, household_id
), labelled AS (
    SELECT members.*, segment FROM members JOIN families USING (country, household_id)
    UNION
    SELECT * EXCLUDE (priority) FROM matches WHERE priority IS NULL
)
SELECT country, segment, snapshot_month,
       count(*) AS n_rows, count(DISTINCT household_id) AS n_households, count(DISTINCT ifa) AS n_devices
FROM labelled
GROUP BY country, segment, snapshot_month
