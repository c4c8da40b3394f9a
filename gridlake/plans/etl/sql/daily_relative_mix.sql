SELECT zone, ${source_percentages}, zoneName AS zone_name, date, ingestion_timestamp
FROM (${daily_generation})
LEFT JOIN zone_lookup USING (zone)
