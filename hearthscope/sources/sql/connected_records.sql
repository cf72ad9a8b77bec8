-- The telco records that give at least one connection row.
SELECT *
FROM telco
WHERE country = 'MY' AND data_month IN ('202104', '202105') AND len(status_quintuples) > 0
