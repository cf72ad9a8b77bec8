SELECT household_id, leader.ifa, final_affluence,
       count(DISTINCT device.ifa) AS n_devices,
       coalesce(sum(connection_brq), 0) AS cellular_brq,
       rank() OVER (ORDER BY cellular_brq DESC) AS place
FROM decision_makers leader
JOIN segmented_devices device USING (household_id)
LEFT JOIN load_connections c ON c.ifa = device.ifa AND carrier_con_type = 'CELLULAR'
WHERE has_wifi = 0 AND leader.ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
GROUP BY household_id, leader.ifa, final_affluence
