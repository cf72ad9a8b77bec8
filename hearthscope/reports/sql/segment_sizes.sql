SELECT segment, count(DISTINCT household_id) AS n_households, count(DISTINCT ifa) AS n_devices
FROM build_segments
GROUP BY segment
