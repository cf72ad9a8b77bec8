SELECT DISTINCT household_id, ifa, final_affluence, has_wifi
FROM build_roles
WHERE decision_maker = 1
