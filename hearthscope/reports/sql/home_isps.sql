SELECT segment, carrier, count(DISTINCT ifa) AS n_devices,
       row_number() OVER (PARTITION BY segment ORDER BY n_devices DESC, carrier NULLS FIRST)::INT AS place
FROM build_segments JOIN load_connections USING (ifa)
WHERE carrier_con_type = 'WIFI'
GROUP BY segment, carrier
QUALIFY place <= 20
