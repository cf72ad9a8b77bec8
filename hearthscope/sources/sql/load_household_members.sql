SELECT household_id, snapshot_month, household_size, home_state, ifa
FROM member_rows
