SELECT zone, flow_zone, datetime,
    coalesce(sum(power_mw) FILTER (direction = 'import'), 0) AS import_mw,
    coalesce(sum(power_mw) FILTER (direction = 'export'), 0) AS export_mw
FROM (${located_flows})
GROUP BY ALL
