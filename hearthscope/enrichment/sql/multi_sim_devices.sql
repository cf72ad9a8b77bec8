SELECT ifa, count(DISTINCT carrier) AS sims, 1 AS dual_sim
FROM load_connections
WHERE ifa IS NOT NULL AND carrier_con_type = 'CELLULAR'
GROUP BY ifa
HAVING sims >= 2
