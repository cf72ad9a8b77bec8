SELECT *, (affluence_rank = 1)::INT AS decision_maker
FROM (
    SELECT household_id, ifa, segment, household_size, home_state, has_wifi,
           final_score, final_affluence, state_only, data_month,
           dense_rank() OVER (PARTITION BY household_id ORDER BY final_score DESC NULLS LAST, ifa)::INT AS affluence_rank
    FROM build_segments
    JOIN household_wifi USING (household_id)
    JOIN load_latest_affluence USING (ifa)
)
