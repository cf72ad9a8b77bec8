WITH figures(report, segment, decision_maker, dimension, place, measures) AS (
    SELECT 'role_counts', segment, decision_maker, NULL::VARCHAR, NULL::INT,
           MAP {'n_households': n_households::DOUBLE, 'n_devices': n_devices}
    FROM role_counts
    UNION ALL
    SELECT 'avg_household_size', segment, NULL, NULL, NULL,
           MAP {'avg_size': avg_size, 'avg_size_by_household': avg_size_by_household}
    FROM avg_household_size
    UNION ALL
    SELECT 'affluence_mix', segment, NULL, final_affluence, place, MAP {'n_devices': n_devices}
    FROM affluence_mix
    UNION ALL
    SELECT 'top_states', segment, NULL, home_state, place, MAP {'n_households': n_households}
    FROM top_states
    UNION ALL
    SELECT 'known_state_households', segment, NULL, NULL, NULL, MAP {'n_households': n_households}
    FROM known_state_households
    UNION ALL
    SELECT 'mobile_carriers', segment, decision_maker, carrier, place, MAP {'n_devices': n_devices}
    FROM mobile_carriers
    UNION ALL
    SELECT 'multi_sim_households', segment, NULL, NULL, NULL,
           MAP {'n_households': n_households, 'n_households_two_plus': n_households_two_plus}
    FROM multi_sim_households
    UNION ALL
    SELECT 'avg_device_age', segment, decision_maker, NULL, NULL,
           MAP {'avg_age_months': avg_age_months, 'avg_age_by_record': avg_age_by_record}
    FROM avg_device_age
    UNION ALL
    SELECT 'device_category_mix', segment, decision_maker, device_category, place,
           MAP {'n_devices': n_devices, 'n_rows': n_rows}
    FROM device_category_mix
    UNION ALL
    SELECT 'device_vendor_mix', segment, decision_maker, device_vendor, place,
           MAP {'n_devices': n_devices, 'n_rows': n_rows}
    FROM device_vendor_mix
    UNION ALL
    SELECT 'platform_mix', segment, decision_maker, platform, place, MAP {'n_devices': n_devices, 'n_rows': n_rows}
    FROM platform_mix
    UNION ALL
    SELECT 'top_app_categories', segment, decision_maker, app_l1_name, place, MAP {'sum_brq': sum_brq}
    FROM top_app_categories
    UNION ALL
    SELECT 'app_request_totals', segment, decision_maker, NULL, NULL, MAP {'sum_brq': sum_brq}
    FROM app_request_totals
    UNION ALL
    SELECT 'connection_counts', segment, NULL, NULL, NULL,
           MAP {'wifi_connections_count': wifi_connections_count, 'cel_connections_count': cel_connections_count,
                'wifi_by_record': wifi_by_record, 'cel_by_record': cel_by_record}
    FROM connection_counts
    UNION ALL
    SELECT 'requests_by_connection_type', segment, NULL, carrier_con_type, NULL, MAP {'sum_brq': sum_brq::DOUBLE}
    FROM requests_by_connection_type
    UNION ALL
    SELECT 'home_isps', segment, NULL, carrier, place, MAP {'n_devices': n_devices}
    FROM home_isps
    UNION ALL
    SELECT 'no_wifi_connection_types', segment, NULL, carrier_con_type, NULL, MAP {'present': 1}
    FROM no_wifi_connection_types
    UNION ALL
    SELECT 'no_wifi_reach', segment, NULL, NULL, NULL, MAP {'n_devices': n_devices, 'n_households': n_households}
    FROM no_wifi_reach
)
SELECT report, segment, decision_maker, dimension,
       unnest(map_keys(measures)) AS measure, place, unnest(map_values(measures)) AS amount
FROM figures
