WITH base AS (
    SELECT DISTINCT segment, ifa, app_l1_name FROM build_segments JOIN categories_used USING (ifa)
), segment_bases AS (
    SELECT segment, count(DISTINCT ifa) AS n_base FROM base GROUP BY segment
), overall AS (
    SELECT app_l1_name, count(DISTINCT ifa) / (SELECT count(DISTINCT ifa) FROM base) AS overall_reach
    FROM base
    GROUP BY app_l1_name
)
SELECT segment, app_l1_name, count(*) AS n_devices, count(*) / n_base AS reach,
       100 * reach / overall_reach AS affinity_index
FROM base JOIN segment_bases USING (segment) JOIN overall USING (app_l1_name)
GROUP BY segment, app_l1_name, n_base, overall_reach
