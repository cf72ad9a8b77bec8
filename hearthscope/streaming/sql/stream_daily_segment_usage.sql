SELECT make_timestamp(epoch_us(seen_at))::DATE AS usage_date, segment, app_l1_name,
       count(*) AS n_rows, coalesce(sum(brq_count), 0)::BIGINT AS sum_brq
FROM apps JOIN (SELECT DISTINCT segment, ifa FROM build_segments) USING (ifa)
WHERE country = 'MY' AND seen_at IS NOT NULL AND ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
GROUP BY ALL
