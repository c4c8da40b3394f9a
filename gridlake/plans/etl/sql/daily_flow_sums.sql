SELECT f.zone, datetime::DATE AS date, direction, flow_zone, ingestion_timestamp,
    sum(power_mw) AS mwh, own.zoneName AS zone_name, other.zoneName AS flow_zone_name
FROM (${latest_flows}) AS f
LEFT JOIN zone_lookup AS own ON own.zone = f.zone
LEFT JOIN zone_lookup AS other ON other.zone = f.flow_zone
GROUP BY ALL
