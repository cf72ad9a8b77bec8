SELECT segment, count(DISTINCT ifa) AS n_devices, count(DISTINCT household_id) AS n_households
FROM build_segments JOIN household_wifi USING (household_id) JOIN load_connections USING (ifa)
WHERE has_wifi = 0
GROUP BY segment
