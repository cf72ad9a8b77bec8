WITH homes AS (
    SELECT household_id,
           string_agg(DISTINCT segment, '+' ORDER BY segment) AS segments,
           max(household_size) AS household_size,
           min(nullif(home_state, 'None')) AS home_state,
           count(DISTINCT ifa) AS n_devices
    FROM build_segments
    GROUP BY household_id
), providers AS (
    SELECT household_id, carrier AS home_isp
    FROM segmented_devices JOIN load_connections USING (ifa)
    WHERE carrier_con_type = 'WIFI' AND carrier IS NOT NULL
    GROUP BY household_id, carrier
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY sum(coalesce(connection_brq, 0)) DESC, carrier) = 1
)
SELECT homes.*, w.has_wifi, ifa AS decision_maker_ifa, final_affluence, carrier, home_isp
FROM homes
JOIN household_wifi w USING (household_id)
LEFT JOIN decision_makers USING (household_id)
LEFT JOIN current_carriers USING (ifa)
LEFT JOIN providers USING (household_id)
