WITH records AS (
    SELECT DISTINCT * EXCLUDE (loaded_at) FROM telco WHERE ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
)
SELECT country, data_month, network.carrier_con_type AS carrier_con_type,
       count(*) AS n_rows, count(DISTINCT ifa) AS n_devices,
       coalesce(sum(network.connection_brq) FILTER (isfinite(network.connection_brq)), 0) AS sum_brq
FROM (SELECT *, unnest(status_quintuples) AS network FROM records)
GROUP BY ALL
