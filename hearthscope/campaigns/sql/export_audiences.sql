SELECT segment, decision_maker, has_wifi, ifa,
       count(*) OVER (PARTITION BY segment, decision_maker, has_wifi) AS audience_size
FROM build_roles
WHERE ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
GROUP BY segment, decision_maker, has_wifi, ifa
