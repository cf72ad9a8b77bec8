SELECT ifa, count(*) AS sims, list(first_month ORDER BY first_month)[2] AS since_month
FROM (SELECT ifa, carrier, min(data_month) AS first_month FROM cellular_rows WHERE country = 'MY' GROUP BY ifa, carrier)
GROUP BY ifa
HAVING sims >= 2
