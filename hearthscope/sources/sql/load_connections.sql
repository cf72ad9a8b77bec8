SELECT ifa, data_month, device_year_released, platform, device_vendor, device_category, device_model,
       cel_connections_count, wifi_connections_count, carrier, carrier_con_type, connection_brq
FROM connection_rows
WHERE country = 'MY' AND data_month IN ('202104', '202105')
