SELECT zone, date, flow_zone AS source_zone, mwh AS imports_mwh, ingestion_timestamp,
    flow_zone_name AS source_zone_name, zone_name
FROM (${daily_flow_sums})
WHERE direction = 'import'
