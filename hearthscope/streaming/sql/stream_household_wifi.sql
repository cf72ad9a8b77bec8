SELECT household_id,
       (count(data_month) = 0 OR count(*) FILTER (carrier_con_type = 'WIFI') > 0)::INT AS has_wifi,
       min(data_month) FILTER (carrier_con_type = 'WIFI') AS first_wifi_month,
       max(data_month) AS last_seen_month
FROM segmented_devices d LEFT JOIN connection_rows c ON c.ifa = d.ifa AND country = 'MY'
GROUP BY household_id
