WITH hours AS (
    SELECT zone, flow_zone, datetime, export_mw - import_mw AS net,
        max(abs(export_mw - import_mw)) OVER (PARTITION BY zone, flow_zone) AS peak_mw
    FROM (${border_hours})
    WHERE datetime = date_trunc('hour', datetime)
),
earlier AS (
    SELECT zone, flow_zone, datetime + INTERVAL 1 HOUR AS datetime, net AS net_before FROM hours
)
SELECT zone, flow_zone, date_trunc('month', datetime)::DATE AS month, count(*) AS hours, peak_mw,
    avg(abs(net)) / nullif(peak_mw, 0) AS utilisation,
    count(*) FILTER (net <> 0 AND 10 * abs(net) >= 9 * peak_mw) AS congested_hours,
    count(*) FILTER (sign(net) * sign(net_before) < 0) AS reversals
FROM hours
LEFT JOIN earlier USING (zone, flow_zone, datetime)
GROUP BY zone, flow_zone, month, peak_mw
