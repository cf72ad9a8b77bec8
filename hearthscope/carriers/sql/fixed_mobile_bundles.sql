SELECT carrier, home_isp, count(*) AS n_households, sum(n_devices)::BIGINT AS n_devices,
       count(*) / sum(count(*)) OVER (PARTITION BY carrier) AS share,
       coalesce(carrier = home_isp, false) AS same_provider
FROM household_profile
WHERE carrier IS NOT NULL
GROUP BY carrier, home_isp
