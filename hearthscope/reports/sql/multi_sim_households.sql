SELECT segment, count(*) AS n_households, count(*) FILTER (n_devices >= 2) AS n_households_two_plus
FROM multi_sim_per_household
GROUP BY segment
