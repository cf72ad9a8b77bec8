WITH by_connection AS (
    SELECT segment,
           sum(wifi_connections_count)::BIGINT AS wifi_connections_count,
           sum(cel_connections_count)::BIGINT AS cel_connections_count
    FROM build_segments JOIN load_connections USING (ifa)
    GROUP BY segment
), by_record AS (
    SELECT segment,
           sum(wifi_connections_count)::BIGINT AS wifi_by_record,
           sum(cel_connections_count)::BIGINT AS cel_by_record
    FROM build_segments JOIN connected_records USING (ifa)
    GROUP BY segment
)
SELECT * FROM by_connection JOIN by_record USING (segment)
