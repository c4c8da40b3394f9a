WITH candidates AS (
    SELECT *, false AS incoming FROM (${latest_flows})
    UNION ALL BY NAME
    SELECT *, true AS incoming FROM (${silver_flows})
)
SELECT zone, datetime, direction, flow_zone, power_mw, updatedAt, ingestion_timestamp,
    CASE WHEN NOT incoming THEN 'kept'
        WHEN count(*) OVER (PARTITION BY zone, datetime, direction, flow_zone) = 2 THEN 'updated'
        ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY zone, datetime, direction, flow_zone
    ORDER BY ingestion_timestamp DESC, incoming DESC) = 1
