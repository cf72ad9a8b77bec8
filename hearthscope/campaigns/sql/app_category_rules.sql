WITH baskets AS (
    SELECT DISTINCT household_id, app_l1_name AS item FROM member_rows JOIN categories_used USING (ifa)
), overall AS (
    SELECT count(DISTINCT household_id) AS n FROM baskets
), conditions AS (
    SELECT *, count(*) OVER (PARTITION BY if_first, if_second) AS n_conditions
    FROM (
        SELECT household_id, item AS if_first, NULL::VARCHAR AS if_second FROM baskets
        UNION ALL
        SELECT household_id, a.item, b.item FROM baskets a JOIN baskets b USING (household_id) WHERE a.item < b.item
    )
), consequences AS (
    SELECT household_id, item AS then_category, count(*) OVER (PARTITION BY item) AS n_consequence FROM baskets
)
SELECT if_first, if_second, then_category, count(*) AS n_households,
       count(*) / n_conditions AS confidence,
       confidence / (n_consequence / (SELECT n FROM overall)) AS lift
FROM conditions JOIN consequences USING (household_id)
WHERE then_category <> if_first AND then_category IS DISTINCT FROM if_second
GROUP BY if_first, if_second, then_category, n_conditions, n_consequence
HAVING 100 * count(*) >= (SELECT n FROM overall) AND 2 * count(*) >= n_conditions
