SELECT grouping(segment, home_state, final_affluence, decision_maker)::INT AS rolled_up,
       segment, home_state, final_affluence, decision_maker,
       count(DISTINCT household_id) AS n_households, count(DISTINCT ifa) AS n_devices
FROM build_roles
GROUP BY CUBE (segment, home_state, final_affluence, decision_maker)
HAVING count(*) > 0
