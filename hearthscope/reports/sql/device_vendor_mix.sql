SELECT segment, decision_maker, device_vendor, count(DISTINCT ifa) AS n_devices, count(*) AS n_rows,
       row_number() OVER (
           PARTITION BY segment, decision_maker
           ORDER BY CASE WHEN decision_maker = 1 THEN n_devices ELSE n_rows END DESC, device_vendor NULLS FIRST
       )::INT AS place
FROM build_roles JOIN load_connections USING (ifa)
GROUP BY segment, decision_maker, device_vendor
QUALIFY place <= 20
