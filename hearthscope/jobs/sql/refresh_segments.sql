WITH october AS (
    SELECT ifa, prediction AS age_band
    FROM ages
    WHERE country = 'MY' AND run_date LIKE '2021-10%' AND prediction IN ('18-24', '25-34', '35-49', '50+')
), bands AS (
    SELECT * FROM october
    UNION
    SELECT ifa, age_band FROM load_age_bands ANTI JOIN october USING (ifa)
), matches AS (
    SELECT household_id, ifa, segment, priority
    FROM member_rows m
    JOIN bands b USING (ifa)
    JOIN life_stage_rules r ON r.age_band = b.age_band AND m.household_size BETWEEN r.min_size AND r.max_size
), families AS (
    SELECT household_id, arg_min(segment, priority) AS segment FROM matches WHERE priority IS NOT NULL GROUP BY 1
), refreshed AS (
    SELECT household_id, ifa, segment FROM member_rows JOIN families USING (household_id)
    UNION
    SELECT household_id, ifa, segment FROM matches WHERE priority IS NULL
), september AS (
    SELECT household_id, ifa, segment FROM build_segments
)
SELECT *, 'added' AS change_type FROM (FROM refreshed EXCEPT FROM september)
UNION ALL
SELECT *, 'removed' FROM (FROM september EXCEPT FROM refreshed)
