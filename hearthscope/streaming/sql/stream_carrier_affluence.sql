SELECT country, data_month, carrier, final_affluence, count(DISTINCT ifa) AS n_devices
FROM cellular_rows JOIN affluence USING (country, data_month, ifa)
GROUP BY ALL
