SELECT datetime::DATE AS date, zone AS src, flow_zone AS dst, sum(export_mw) - sum(import_mw) AS mwh
FROM (${border_hours})
WHERE zone <> flow_zone
GROUP BY ALL
HAVING mwh > 0
