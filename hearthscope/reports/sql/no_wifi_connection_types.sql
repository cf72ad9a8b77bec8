SELECT DISTINCT segment, carrier_con_type
FROM build_segments JOIN household_wifi USING (household_id) JOIN load_connections USING (ifa)
WHERE has_wifi = 0
