SELECT segment, final_affluence, count(DISTINCT ifa) AS n_devices,
       row_number() OVER (PARTITION BY segment ORDER BY n_devices DESC, final_affluence NULLS FIRST)::INT AS place
FROM build_roles
GROUP BY segment, final_affluence
QUALIFY place <= 20
