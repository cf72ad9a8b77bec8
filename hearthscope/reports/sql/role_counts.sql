SELECT segment, decision_maker, count(DISTINCT household_id) AS n_households, count(DISTINCT ifa) AS n_devices
FROM build_roles
GROUP BY segment, decision_maker
