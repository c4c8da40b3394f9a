WITH freshest AS (
    SELECT * FROM (${mix_fetches})
    WHERE updatedAt IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zone, datetime ORDER BY updatedAt DESC, ingestion_timestamp DESC) = 1
)
SELECT zone, datetime, kept.updatedAt AS kept_updated_at,
    kept.ingestion_timestamp AS kept_ingestion, kept.total_mw AS kept_total_mw,
    freshest.updatedAt AS freshest_updated_at, freshest.ingestion_timestamp AS freshest_ingestion,
    freshest.total_mw AS freshest_total_mw
FROM (${located_mix}) AS kept
JOIN freshest USING (zone, datetime)
WHERE kept.updatedAt < freshest.updatedAt
