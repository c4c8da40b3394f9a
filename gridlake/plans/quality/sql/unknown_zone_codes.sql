WITH uses AS (
    SELECT 'mix_zone' AS role, zone AS code, ingestion_timestamp FROM (${mix_rows})
    UNION ALL SELECT 'flows_zone', zone, ingestion_timestamp FROM (${flow_rows})
    UNION ALL SELECT 'neighbour', flow_zone, ingestion_timestamp FROM (${flow_rows})
)
SELECT role, code, count(*) AS row_count, min(ingestion_timestamp) AS first_seen,
    max(ingestion_timestamp) AS last_seen, zone AS suggested_zone
FROM uses
LEFT JOIN zone_lookup
    ON zone = translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE code IS NOT NULL AND code NOT IN (SELECT zone FROM zone_lookup)
GROUP BY ALL
