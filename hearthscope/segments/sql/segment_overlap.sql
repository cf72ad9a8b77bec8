WITH ids AS (
    SELECT segment, list(DISTINCT household_id) AS homes, list(DISTINCT ifa) AS devices
    FROM build_segments
    GROUP BY segment
)
SELECT a.segment AS segment_a, b.segment AS segment_b,
       len(list_intersect(a.homes, b.homes)) AS n_households,
       len(list_intersect(a.devices, b.devices)) AS n_devices,
       n_households / (len(a.homes) + len(b.homes) - n_households) AS household_jaccard
FROM ids a JOIN ids b ON a.segment < b.segment
