SELECT later.data_month, earlier.carrier AS from_carrier, later.carrier AS to_carrier,
       count(*) AS n_devices,
       n_devices / sum(n_devices) OVER (PARTITION BY later.data_month, earlier.carrier) AS share
FROM monthly_main_carrier earlier
JOIN monthly_main_carrier later
  ON later.ifa = earlier.ifa
 AND strptime(later.data_month, '%Y%m') = strptime(earlier.data_month, '%Y%m') + INTERVAL 1 MONTH
GROUP BY later.data_month, earlier.carrier, later.carrier
