SELECT segment, decision_maker, device_category, count(DISTINCT ifa) AS n_devices, count(*) AS n_rows,
       row_number() OVER (PARTITION BY segment, decision_maker ORDER BY device_category NULLS FIRST)::INT AS place
FROM build_roles JOIN load_connections USING (ifa)
GROUP BY segment, decision_maker, device_category
QUALIFY place <= 20
