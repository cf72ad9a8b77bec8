WITH observations AS (
    SELECT ifa, app_l1_name, app_bundle, brq_count, seen_at, country, data_month,
           epoch_us(min(loaded_at)) >= epoch_us(strptime(data_month || '08', '%Y%m%d') + INTERVAL 1 MONTH) AS is_late
    FROM apps
    GROUP BY ifa, app_l1_name, app_bundle, brq_count, seen_at, country, data_month
)
SELECT country, data_month, app_l1_name,
       count(*) AS n_rows,
       count(*) FILTER (is_late) AS n_late,
       count(DISTINCT ifa) AS n_devices,
       coalesce(sum(brq_count), 0)::BIGINT AS sum_brq,
       coalesce(sum(brq_count) FILTER (is_late), 0)::BIGINT AS late_brq
FROM observations
GROUP BY country, data_month, app_l1_name
