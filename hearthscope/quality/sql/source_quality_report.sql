WITH delivered(source_name, country, data_period, ifa, loaded_at, content, is_usable) AS (
    SELECT 'ages', country, run_date, ifa, loaded_at, dense_rank() OVER (ORDER BY ifa, prediction, label),
           prediction IN ('18-24', '25-34', '35-49', '50+')
    FROM ages
    UNION ALL
    SELECT 'telco', country, data_month, ifa, loaded_at,
           dense_rank() OVER (ORDER BY ifa, device_year_released, platform, device_vendor, device_category, device_model,
                                       cel_connections_count, wifi_connections_count, status_quintuples),
           len(status_quintuples) > 0
    FROM telco
    UNION ALL
    SELECT 'affluence', country, data_month, ifa, loaded_at,
           dense_rank() OVER (ORDER BY ifa, final_score, final_affluence, state_only), isfinite(final_score)
    FROM affluence
    UNION ALL
    SELECT 'apps', country, data_month, ifa, loaded_at,
           dense_rank() OVER (ORDER BY ifa, app_l1_name, app_bundle, brq_count, seen_at), brq_count >= 0
    FROM apps
), timed AS (
    SELECT *, epoch_us(loaded_at) - min(epoch_us(loaded_at)) OVER (PARTITION BY source_name, country, data_period) AS delay
    FROM delivered
)
SELECT source_name, country, data_period,
       count(*) AS n_rows,
       count(*) FILTER (coalesce(ifa, '') = '') AS n_missing_id,
       count(*) FILTER (ifa = '00000000-0000-0000-0000-000000000000') AS n_zero_id,
       count(DISTINCT ifa) FILTER (ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')) AS n_devices,
       count(*) - count(DISTINCT content) AS n_repeats,
       count(*) FILTER (delay > 72 * 3600 * 1000000::BIGINT) AS n_late,
       count(*) FILTER (is_usable IS NOT TRUE) AS n_bad_value
FROM timed
GROUP BY source_name, country, data_period
