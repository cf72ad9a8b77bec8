WITH trial_rules AS (
    SELECT * REPLACE (CASE WHEN segment = 'extended_family' THEN 5 ELSE min_size END AS min_size) FROM life_stage_rules
    UNION ALL
    SELECT 'empty_nesters', 1, 2, '35-49', NULL
), matches AS (
    SELECT household_id, ifa, segment, priority
    FROM member_rows m
    JOIN load_age_bands b USING (ifa)
    JOIN trial_rules r ON r.age_band = b.age_band AND m.household_size BETWEEN r.min_size AND r.max_size
), families AS (
    SELECT household_id, arg_min(segment, priority) AS segment FROM matches WHERE priority IS NOT NULL GROUP BY 1
), trial AS (
    SELECT household_id, ifa, segment FROM member_rows JOIN families USING (household_id)
    UNION
    SELECT household_id, ifa, segment FROM matches WHERE priority IS NULL
), today AS (
    SELECT household_id, ifa, segment FROM build_segments
)
SELECT *, 'added' AS change_type FROM (FROM trial EXCEPT FROM today)
UNION ALL
SELECT *, 'removed' FROM (FROM today EXCEPT FROM trial)
