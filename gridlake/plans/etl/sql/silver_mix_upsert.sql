WITH candidates AS (
    SELECT *, false AS incoming FROM (${latest_mix})
    UNION ALL BY NAME
    SELECT *, true AS incoming FROM (${silver_mix})
)
SELECT zone, datetime, updatedAt, ingestion_timestamp, ${measures},
    CASE WHEN NOT incoming THEN 'kept'
        WHEN count(*) OVER (PARTITION BY zone, datetime) = 2 THEN 'updated'
        ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY zone, datetime ORDER BY ingestion_timestamp DESC, incoming DESC) = 1
