WITH devices AS (
    SELECT ifa FROM load_age_bands
    UNION SELECT ifa FROM load_connections
    UNION SELECT ifa FROM load_latest_affluence
    UNION SELECT ifa FROM load_app_usage
), bands AS (
    SELECT ifa, first(age_band ORDER BY last_run_date DESC, n_rows DESC, age_band) AS age_band
    FROM load_age_bands
    GROUP BY ifa
), handsets AS (
    SELECT ifa, min(device_age) AS handset_age FROM derive_device_age GROUP BY ifa
), favourites AS (
    SELECT ifa, first(app_l1_name ORDER BY sum_brq DESC NULLS LAST, app_l1_name) AS top_app_category
    FROM load_app_usage
    WHERE app_l1_name IS NOT NULL
    GROUP BY ifa
)
SELECT ifa, age_band, handset_age, carrier, coalesce(dual_sim, 0) AS dual_sim,
       final_score, final_affluence, top_app_category
FROM devices
LEFT JOIN bands USING (ifa)
LEFT JOIN handsets USING (ifa)
LEFT JOIN current_carriers USING (ifa)
LEFT JOIN multi_sim_devices USING (ifa)
LEFT JOIN load_latest_affluence USING (ifa)
LEFT JOIN favourites USING (ifa)
WHERE ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
