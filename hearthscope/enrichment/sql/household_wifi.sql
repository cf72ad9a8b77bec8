SELECT household_id,
       (count(c.ifa) = 0 OR count(*) FILTER (carrier_con_type = 'WIFI') > 0)::INT AS has_wifi,
       count(c.ifa) > 0 AS observed
FROM build_segments s LEFT JOIN load_connections c ON c.ifa = s.ifa
GROUP BY household_id
