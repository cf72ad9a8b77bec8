SELECT segment, carrier_con_type, TRY_CAST(sum(connection_brq) AS DECIMAL(20, 0)) AS sum_brq
FROM build_segments JOIN load_connections USING (ifa)
GROUP BY segment, carrier_con_type
