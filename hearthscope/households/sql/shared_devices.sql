SELECT ifa, count(DISTINCT household_id) AS n_households, max(at_once) AS max_at_once,
       count(DISTINCT nullif(home_state, 'None')) AS n_states
FROM (SELECT *, count(DISTINCT household_id) OVER (PARTITION BY ifa, snapshot_month) AS at_once FROM member_rows)
GROUP BY ifa
HAVING n_households >= 2
