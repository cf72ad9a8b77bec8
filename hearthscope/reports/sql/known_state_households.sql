SELECT segment, count(DISTINCT household_id) AS n_households
FROM build_segments
WHERE home_state <> 'None'
GROUP BY segment
