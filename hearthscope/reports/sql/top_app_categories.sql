SELECT segment, decision_maker, app_l1_name, sum(brq_count)::BIGINT AS sum_brq,
       row_number() OVER (
           PARTITION BY segment, decision_maker ORDER BY sum_brq DESC NULLS LAST, app_l1_name NULLS FIRST
       )::INT AS place
FROM build_roles JOIN app_rows USING (ifa)
GROUP BY segment, decision_maker, app_l1_name
QUALIFY place <= 20
