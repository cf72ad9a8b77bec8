WITH matches AS (
    SELECT m.*, r.segment, r.priority
    FROM member_rows m
    JOIN load_age_bands b USING (ifa)
    JOIN life_stage_rules r ON r.age_band = b.age_band AND m.household_size BETWEEN r.min_size AND r.max_size
), families AS (
    SELECT household_id, arg_min(segment, priority) AS segment
    FROM matches
    WHERE priority IS NOT NULL
    GROUP BY household_id
)
SELECT home_state, household_id, household_members, household_size, ifa, segment
FROM member_rows JOIN families USING (household_id)
UNION
SELECT home_state, household_id, household_members, household_size, ifa, segment
FROM matches
WHERE priority IS NULL
