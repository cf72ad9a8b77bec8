SELECT ifa, prediction AS age_band, count(*) AS n_rows, max(run_date) AS last_run_date
FROM ages
WHERE country = 'MY' AND run_date LIKE '2021-09%' AND ifa IS NOT NULL
  AND prediction IN ('18-24', '25-34', '35-49', '50+')
GROUP BY ifa, prediction
