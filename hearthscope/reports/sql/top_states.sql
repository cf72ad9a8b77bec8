SELECT segment, home_state, count(DISTINCT household_id) AS n_households,
       row_number() OVER (PARTITION BY segment ORDER BY n_households DESC, home_state NULLS FIRST)::INT AS place
FROM build_roles
GROUP BY segment, home_state
QUALIFY place <= 20
