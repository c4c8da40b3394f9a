WITH days AS (
    SELECT zone, date, max(ingestion_timestamp) AS ingestion_timestamp,
        sum(COLUMNS(* EXCLUDE (zone, date, ingestion_timestamp)))
    FROM (${daily_generation})
    GROUP BY zone, date
)
SELECT zone, ${source_percentages}, zoneName AS zone_name, date, ingestion_timestamp,
    CASE WHEN total_mw <> 0 THEN
        CASE greatest(${sources})
            WHEN biomass THEN 'biomass' WHEN coal THEN 'coal' WHEN gas THEN 'gas'
            WHEN geothermal THEN 'geothermal' WHEN hydro THEN 'hydro' WHEN nuclear THEN 'nuclear'
            WHEN oil THEN 'oil' WHEN solar THEN 'solar' WHEN "unknown" THEN 'unknown'
            ELSE 'wind' END
    END AS main_source
FROM days
LEFT JOIN zone_lookup USING (zone)
