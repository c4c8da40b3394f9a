WITH reported AS (
    SELECT zone, datetime, direction, flow_zone, power_mw AS reported_mw
    FROM (${flow_rows})
    WHERE ingestion_timestamp < datetime::DATE + INTERVAL 2 DAY
    QUALIFY row_number() OVER (
        PARTITION BY zone, datetime, direction, flow_zone ORDER BY ingestion_timestamp DESC) = 1
)
SELECT zone, datetime::DATE AS date, direction,
    coalesce(sum(reported_mw), 0) AS reported_mwh, sum(power_mw) AS current_mwh,
    count(*) FILTER (reported_mw IS NULL) AS late_flows,
    count(*) FILTER (reported_mw <> power_mw) AS revised_flows
FROM (${located_flows})
LEFT JOIN reported USING (zone, datetime, direction, flow_zone)
GROUP BY ALL
HAVING late_flows + revised_flows > 0
