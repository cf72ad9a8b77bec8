SELECT segment, household_id, count(*) AS sum_dual_sim, count(DISTINCT ifa) AS n_devices
FROM build_segments JOIN multi_sim_devices USING (ifa)
GROUP BY segment, household_id
