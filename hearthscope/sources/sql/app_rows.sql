SELECT *
FROM apps
WHERE country = 'MY' AND data_month BETWEEN '202104' AND '202106' AND ifa IS NOT NULL
