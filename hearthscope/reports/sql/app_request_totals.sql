SELECT segment, decision_maker, sum(brq_count)::BIGINT AS sum_brq
FROM build_roles JOIN app_rows USING (ifa)
GROUP BY segment, decision_maker
