SELECT ifa, data_month, score AS final_score, final_affluence, state_only
FROM (SELECT *, CASE WHEN isfinite(final_score) THEN final_score END AS score FROM affluence)
WHERE country = 'MY' AND data_month BETWEEN '202104' AND '202106' AND ifa IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ifa
    ORDER BY data_month DESC, score DESC NULLS LAST, final_affluence NULLS LAST, state_only NULLS LAST
) = 1
