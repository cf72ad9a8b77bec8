WITH months AS (
    SELECT segment, data_month,
           coalesce(sum(connection_brq) FILTER (carrier_con_type = 'WIFI'), 0) AS wifi_brq,
           coalesce(sum(connection_brq) FILTER (carrier_con_type = 'CELLULAR'), 0) AS cellular_brq,
           wifi_brq / nullif(wifi_brq + cellular_brq, 0) AS wifi_share
    FROM (SELECT DISTINCT segment, ifa FROM build_segments) JOIN connection_rows USING (ifa)
    WHERE country = 'MY' AND carrier_con_type IN ('WIFI', 'CELLULAR')
      AND ifa NOT IN ('', '00000000-0000-0000-0000-000000000000')
    GROUP BY segment, data_month
)
SELECT later.*, earlier.wifi_share AS previous_share
FROM months later
LEFT JOIN months earlier
  ON earlier.segment = later.segment
 AND strptime(earlier.data_month, '%Y%m') + INTERVAL 1 MONTH = strptime(later.data_month, '%Y%m')
