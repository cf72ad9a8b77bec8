SELECT segment, s.n_households, s.n_devices, avg_size,
       coalesce(leaders.n_devices, 0) AS n_decision_makers,
       coalesce(sims.n_households, 0) AS n_multi_sim_households,
       coalesce(offline.n_households, 0) AS n_no_wifi_households,
       states.home_state AS top_state,
       isps.carrier AS top_isp,
       carriers.carrier AS top_carrier,
       categories.app_l1_name AS top_app_category
FROM segment_sizes s
JOIN avg_household_size USING (segment)
LEFT JOIN (SELECT * FROM role_counts WHERE decision_maker = 1) leaders USING (segment)
LEFT JOIN multi_sim_households sims USING (segment)
LEFT JOIN no_wifi_reach offline USING (segment)
LEFT JOIN (SELECT * FROM top_states WHERE place = 1) states USING (segment)
LEFT JOIN (SELECT * FROM home_isps WHERE place = 1) isps USING (segment)
LEFT JOIN (SELECT * FROM mobile_carriers WHERE place = 1 AND decision_maker = 1) carriers USING (segment)
LEFT JOIN (SELECT * FROM top_app_categories WHERE place = 1 AND decision_maker = 1) categories USING (segment)
