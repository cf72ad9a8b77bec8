SELECT ifa, data_month, carrier, carrier_con_type, connection_brq
FROM load_connections
