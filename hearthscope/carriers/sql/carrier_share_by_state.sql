SELECT segment, home_state, carrier, count(DISTINCT ifa) AS n_devices,
       n_devices / sum(n_devices) OVER (PARTITION BY segment, home_state) AS share,
       rank() OVER (PARTITION BY segment, home_state ORDER BY n_devices DESC)::INT AS place
FROM build_segments JOIN current_carriers USING (ifa)
WHERE home_state <> 'None'
GROUP BY segment, home_state, carrier
