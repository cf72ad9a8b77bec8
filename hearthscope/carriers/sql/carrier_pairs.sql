WITH customers AS (
    SELECT *, count(*) OVER (PARTITION BY segment, carrier) AS n_customers
    FROM (
        SELECT DISTINCT segment, ifa, carrier
        FROM build_segments JOIN cellular_rows USING (ifa)
        WHERE country = 'MY' AND data_month IN ('202104', '202105')
    )
)
SELECT segment, a.carrier AS carrier_a, b.carrier AS carrier_b, count(*) AS n_devices,
       count(*) / max(a.n_customers) AS share_of_a, count(*) / max(b.n_customers) AS share_of_b
FROM customers a JOIN customers b USING (segment, ifa)
WHERE a.carrier < b.carrier
GROUP BY segment, a.carrier, b.carrier
