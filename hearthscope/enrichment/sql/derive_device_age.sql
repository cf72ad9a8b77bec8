WITH parts AS (
    SELECT DISTINCT ifa, device_year_released,
           substr(device_year_released, 1, 4) AS year_text, substr(device_year_released, 6, 9) AS month_text
    FROM load_connections
), spellings AS (
    SELECT number, unnest([lower(monthname(make_date(2000, number, 1))), lpad(number::VARCHAR, 2, '0')]) AS month_text
    FROM range(1, 13) AS months(number)
)
SELECT ifa, device_year_released,
       CASE WHEN regexp_full_match(year_text, '[1-9][0-9]{3}') THEN make_date(year_text::INT, number, 1) END AS release_date,
       date_diff('month', release_date, DATE '2021-10-01')::DOUBLE AS device_age
FROM parts LEFT JOIN spellings USING (month_text)
