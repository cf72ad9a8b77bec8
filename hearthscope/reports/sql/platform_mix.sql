SELECT segment, decision_maker, platform, count(DISTINCT ifa) AS n_devices, count(*) AS n_rows,
       row_number() OVER (PARTITION BY segment, decision_maker ORDER BY platform NULLS FIRST)::INT AS place
FROM build_roles JOIN load_connections USING (ifa)
GROUP BY segment, decision_maker, platform
QUALIFY place <= 20
