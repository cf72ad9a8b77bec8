WITH kept AS (
    SELECT *
    FROM connection_rows
    WHERE country = 'MY' AND carrier IS NOT NULL AND carrier_con_type IN ('CELLULAR', 'WIFI')
      AND ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
)
SELECT from_month, to_month, carrier, carrier_con_type, count(DISTINCT ifa) AS n_devices
FROM kept
JOIN (SELECT DISTINCT data_month AS from_month FROM kept) ON from_month <= data_month
JOIN (SELECT DISTINCT data_month AS to_month FROM kept) ON data_month <= to_month
GROUP BY ALL
