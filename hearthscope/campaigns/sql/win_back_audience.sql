WITH leavers AS (
    SELECT DISTINCT household_id, ifa, earlier.carrier AS from_carrier, later.carrier AS to_carrier,
           later.data_month AS left_in
    FROM segmented_devices
    JOIN monthly_main_carrier earlier USING (ifa)
    JOIN monthly_main_carrier later USING (ifa)
    WHERE later.is_current AND later.carrier <> earlier.carrier
      AND strptime(earlier.data_month, '%Y%m') + INTERVAL 1 MONTH = strptime(later.data_month, '%Y%m')
), stayers AS (
    SELECT household_id, carrier AS from_carrier, count(*) AS n_still_there
    FROM segmented_devices JOIN current_carriers USING (ifa)
    GROUP BY household_id, carrier
)
SELECT * FROM leavers JOIN stayers USING (household_id, from_carrier)
