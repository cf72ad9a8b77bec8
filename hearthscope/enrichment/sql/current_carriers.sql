SELECT ifa, carrier
FROM monthly_main_carrier
WHERE is_current
