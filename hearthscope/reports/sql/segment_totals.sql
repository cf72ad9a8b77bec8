SELECT (SELECT count(DISTINCT household_id) FROM member_rows) AS n_eligible_households,
       count(*) AS n_rows, count(DISTINCT household_id) AS n_households, count(DISTINCT ifa) AS n_devices
FROM build_segments
