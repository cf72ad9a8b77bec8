SELECT segment, decision_maker, carrier, count(DISTINCT ifa) AS n_devices,
       row_number() OVER (PARTITION BY segment, decision_maker ORDER BY n_devices DESC, carrier NULLS FIRST)::INT AS place
FROM build_roles JOIN load_connections USING (ifa)
WHERE carrier_con_type = 'CELLULAR'
GROUP BY segment, decision_maker, carrier
QUALIFY place <= 20
