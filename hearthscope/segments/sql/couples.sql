SELECT DISTINCT household_id, ifa
FROM build_segments
WHERE segment = 'couples'
