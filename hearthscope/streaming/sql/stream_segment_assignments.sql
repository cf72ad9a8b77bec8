SELECT DISTINCT household_id, ifa, segment
FROM build_segments
