SELECT ifa, data_month, carrier,
       sum(coalesce(connection_brq, 0)) AS sum_brq,
       count(*) OVER (PARTITION BY ifa, data_month) AS n_carriers,
       data_month = max(data_month) OVER (PARTITION BY ifa) AS is_current
FROM cellular_rows
WHERE country = 'MY'
GROUP BY ifa, data_month, carrier
QUALIFY row_number() OVER (PARTITION BY ifa, data_month ORDER BY sum_brq DESC, carrier) = 1
