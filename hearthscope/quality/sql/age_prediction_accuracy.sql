SELECT country, run_date, label AS declared_band, prediction AS predicted_band,
       count(DISTINCT ifa) AS n_devices,
       n_devices / sum(n_devices) OVER (PARTITION BY country, run_date, label) AS share_of_declared,
       n_devices / sum(n_devices) OVER (PARTITION BY country, run_date, prediction) AS share_of_predicted
FROM ages
WHERE prediction IN ('18-24', '25-34', '35-49', '50+') AND label IN ('18-24', '25-34', '35-49', '50+')
  AND ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
GROUP BY country, run_date, label, prediction
