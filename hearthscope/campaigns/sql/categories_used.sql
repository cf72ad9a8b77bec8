-- The named app categories of addressable devices.
SELECT ifa, app_l1_name, n_rows
FROM load_app_usage
WHERE app_l1_name IS NOT NULL AND ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
