-- One row per network seen, in all countries and months.
SELECT * EXCLUDE (network, status_quintuples),
       network.carrier AS carrier,
       network.carrier_con_type AS carrier_con_type,
       CASE WHEN isfinite(network.connection_brq) THEN network.connection_brq END AS connection_brq
FROM (SELECT *, unnest(status_quintuples) AS network FROM telco)
