SELECT household_id,
       max(household_size) AS household_size,
       count(DISTINCT m.ifa) AS n_devices,
       count(DISTINCT b.ifa) AS n_with_age,
       string_agg(DISTINCT age_band, ',' ORDER BY age_band) AS age_bands,
       CASE WHEN count(b.ifa) = 0 THEN 'no_age' ELSE 'no_rule' END AS reason
FROM member_rows m
LEFT JOIN load_age_bands b ON b.ifa = m.ifa
WHERE household_id NOT IN (SELECT household_id FROM build_segments)
GROUP BY household_id
