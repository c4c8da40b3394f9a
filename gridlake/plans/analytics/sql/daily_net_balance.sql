WITH days AS (
    SELECT zone, flow_zone, datetime::DATE AS date, sum(import_mw) AS imports_mwh,
        sum(export_mw) AS exports_mwh, sum(import_mw) - sum(export_mw) AS net_import_mwh
    FROM (${border_hours})
    GROUP BY ALL
)
SELECT days.*,
    sum(net_import_mwh) OVER (PARTITION BY days.zone, flow_zone ORDER BY date)
        AS cumulative_net_mwh,
    own.zoneName AS zone_name, other.zoneName AS flow_zone_name
FROM days
LEFT JOIN zone_lookup AS own ON own.zone = days.zone
LEFT JOIN zone_lookup AS other ON other.zone = flow_zone
