WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY household_id) AS n_devices FROM addressable_members
)
SELECT a.household_id AS household_a, b.household_id AS household_b, count(*) AS n_shared,
       count(*) / (a.n_devices + b.n_devices - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.ifa = b.ifa AND a.household_id < b.household_id
GROUP BY a.household_id, b.household_id, a.n_devices, b.n_devices
HAVING jaccard >= 0.5
