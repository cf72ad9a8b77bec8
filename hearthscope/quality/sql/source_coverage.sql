WITH devices AS (
    SELECT DISTINCT segment, ifa,
           ifa IN (SELECT ifa FROM load_age_bands) AS has_age,
           ifa IN (SELECT ifa FROM load_connections) AS has_connections,
           ifa IN (SELECT ifa FROM load_latest_affluence) AS has_affluence,
           ifa IN (SELECT ifa FROM load_app_usage) AS has_apps
    FROM build_segments
)
SELECT segment,
       count(*) AS n_devices,
       count(*) FILTER (has_age) AS n_with_age,
       count(*) FILTER (has_connections) AS n_with_connections,
       count(*) FILTER (has_affluence) AS n_with_affluence,
       count(*) FILTER (has_apps) AS n_with_apps,
       count(*) FILTER (has_age AND has_connections AND has_affluence AND has_apps) AS n_with_all
FROM devices
GROUP BY segment
