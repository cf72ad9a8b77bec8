WITH RECURSIVE links AS (
    SELECT DISTINCT a.household_id AS origin, b.household_id AS neighbour
    FROM addressable_members a JOIN addressable_members b USING (ifa)
), reachable(household_id, reached) AS (
    SELECT household_id, household_id FROM member_rows
    UNION
    SELECT household_id, neighbour FROM reachable JOIN links ON origin = reached
)
SELECT household_id, min(reached) AS cluster_id, count(*) AS n_households
FROM reachable
GROUP BY household_id
