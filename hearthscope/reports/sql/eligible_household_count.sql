SELECT count(DISTINCT household_id) AS n_households
FROM member_rows
