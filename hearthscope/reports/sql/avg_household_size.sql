WITH by_row AS (
    SELECT segment, avg(household_size) AS avg_size FROM build_segments GROUP BY segment
), by_household AS (
    SELECT segment, avg(household_size) AS avg_size_by_household
    FROM (SELECT DISTINCT segment, household_id, household_size FROM build_segments)
    GROUP BY segment
)
SELECT * FROM by_row JOIN by_household USING (segment)
