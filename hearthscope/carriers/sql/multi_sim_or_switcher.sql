WITH spans AS (
    SELECT ifa, carrier, min(data_month) AS first_month, max(data_month) AS last_month
    FROM cellular_rows JOIN multi_sim_devices USING (ifa)
    WHERE country = 'MY' AND data_month IN ('202104', '202105')
    GROUP BY ifa, carrier
)
SELECT ifa,
       count(*) FILTER (first_month < last_month) AS n_kept,
       count(*) FILTER (last_month = '202104') AS n_dropped,
       count(*) FILTER (first_month = '202105') AS n_gained,
       CASE WHEN min(first_month) = max(last_month) THEN 'one_month'
            WHEN n_kept >= 2 THEN 'multi_sim'
            WHEN n_kept = 0 THEN 'switcher'
            ELSE 'mixed' END AS sim_pattern
FROM spans
GROUP BY ifa
