SELECT segment, ifa, min(device_age) AS handset_age, final_affluence, carrier,
       count(DISTINCT household_id) AS n_households
FROM build_roles
JOIN derive_device_age USING (ifa)
LEFT JOIN current_carriers USING (ifa)
WHERE decision_maker = 1 AND ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
GROUP BY segment, ifa, final_affluence, carrier
HAVING handset_age >= 24
