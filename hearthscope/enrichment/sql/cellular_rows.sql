-- The connection rows of addressable devices that name a mobile carrier, in all countries and months.
SELECT country, data_month, ifa, carrier, connection_brq
FROM connection_rows
WHERE carrier_con_type = 'CELLULAR' AND carrier IS NOT NULL AND ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
