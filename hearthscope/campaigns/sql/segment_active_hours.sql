WITH spells AS (
    SELECT ifa, brq_count, hour(make_timestamp(epoch_us(seen_at)))::INT AS utc_hour,
           1 / count(*) OVER (PARTITION BY ifa) AS vote
    FROM app_rows
    WHERE seen_at IS NOT NULL AND ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
)
SELECT segment, utc_hour, count(DISTINCT ifa) AS n_devices, coalesce(sum(brq_count), 0)::BIGINT AS sum_brq,
       sum(vote) / sum(sum(vote)) OVER (PARTITION BY segment) AS activity_share
FROM spells JOIN (SELECT DISTINCT segment, ifa FROM build_segments) USING (ifa)
GROUP BY segment, utc_hour
