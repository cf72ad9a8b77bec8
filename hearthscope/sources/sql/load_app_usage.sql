SELECT ifa, app_l1_name, count(*) AS n_rows, count(DISTINCT data_month) AS n_months, sum(brq_count)::BIGINT AS sum_brq
FROM app_rows
GROUP BY ifa, app_l1_name
