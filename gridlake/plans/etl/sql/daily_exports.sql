SELECT zone, date, flow_zone AS destination_zone, mwh AS exports_mwh, ingestion_timestamp,
    flow_zone_name AS destination_zone_name, zone_name
FROM (${daily_flow_sums})
WHERE direction = 'export'
