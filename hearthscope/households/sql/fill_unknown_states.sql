WITH stateless AS (
    SELECT household_id FROM member_rows GROUP BY household_id HAVING count(nullif(home_state, 'None')) = 0
), tallies AS (
    SELECT household_id, state_only, count(*) AS votes
    FROM addressable_members JOIN load_latest_affluence USING (ifa)
    WHERE state_only <> 'None'
    GROUP BY household_id, state_only
)
SELECT household_id, first(state_only ORDER BY votes DESC, state_only) AS inferred_state,
       coalesce(max(votes), 0) AS n_votes, coalesce(sum(votes), 0)::BIGINT AS n_voters
FROM stateless LEFT JOIN tallies USING (household_id)
GROUP BY household_id
