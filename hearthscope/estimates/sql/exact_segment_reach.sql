SELECT segment, app_l1_name, count(DISTINCT ifa) AS n_devices, count(DISTINCT household_id) AS n_households
FROM build_segments JOIN categories_used USING (ifa)
GROUP BY segment, app_l1_name
