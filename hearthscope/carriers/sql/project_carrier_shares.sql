WITH RECURSIVE chances AS (
    SELECT from_carrier, to_carrier, sum(n_devices) / sum(sum(n_devices)) OVER (PARTITION BY from_carrier) AS chance
    FROM carrier_switch_matrix
    GROUP BY from_carrier, to_carrier
), timeline(segment, months_ahead, carrier, share) AS (
    SELECT segment, 0, carrier, count(DISTINCT ifa) / sum(count(DISTINCT ifa)) OVER (PARTITION BY segment)
    FROM build_segments JOIN current_carriers USING (ifa)
    GROUP BY segment, carrier
    UNION ALL
    SELECT segment, months_ahead + 1, coalesce(to_carrier, carrier), sum(share * coalesce(chance, 1))
    FROM timeline LEFT JOIN chances ON from_carrier = carrier
    WHERE months_ahead < 12
    GROUP BY 1, 2, 3
)
SELECT * FROM timeline WHERE share > 0
