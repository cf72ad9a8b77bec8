WITH sightings AS (
    SELECT country, ifa, data_month FROM telco
    UNION SELECT country, ifa, data_month FROM affluence
    UNION SELECT country, ifa, data_month FROM apps
), cells AS (
    SELECT first_month, data_month, count(*) AS n_devices
    FROM (
        SELECT data_month, min(data_month) OVER (PARTITION BY ifa) AS first_month
        FROM sightings
        WHERE country = 'MY' AND ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
    )
    GROUP BY first_month, data_month
)
SELECT c.first_month, c.data_month,
       date_diff('month', strptime(c.first_month, '%Y%m'), strptime(c.data_month, '%Y%m'))::INT AS months_later,
       c.n_devices, c.n_devices / cohort.n_devices AS retention
FROM cells c JOIN cells cohort ON cohort.first_month = c.first_month AND cohort.data_month = c.first_month
