WITH by_connection AS (
    SELECT segment, decision_maker, avg(device_age) AS avg_age_months
    FROM build_roles
    JOIN load_connections USING (ifa)
    LEFT JOIN derive_device_age USING (ifa, device_year_released)
    GROUP BY segment, decision_maker
), by_record AS (
    SELECT segment, decision_maker, avg(device_age) AS avg_age_by_record
    FROM build_roles
    JOIN connected_records USING (ifa)
    LEFT JOIN derive_device_age USING (ifa, device_year_released)
    GROUP BY segment, decision_maker
)
SELECT * FROM by_connection JOIN by_record USING (segment, decision_maker)
