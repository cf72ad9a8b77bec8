SELECT DISTINCT household_id, ifa
FROM member_rows
WHERE ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
