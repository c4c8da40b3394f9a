SELECT row_number() OVER (ORDER BY datetime NULLS FIRST, flow_zone) AS row_no,
    f.zone, datetime, flow_zone AS source_zone, power_mw, ingestion_timestamp,
    other.zoneName AS source_zone_name, own.zoneName AS zone_name
FROM (${latest_flows}) AS f
LEFT JOIN zone_lookup AS own ON own.zone = f.zone
LEFT JOIN zone_lookup AS other ON other.zone = f.flow_zone
WHERE f.zone = 'XHUB' AND direction = 'import'
