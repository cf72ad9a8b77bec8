-- Each segmented household's distinct devices.
SELECT DISTINCT household_id, ifa
FROM build_segments
