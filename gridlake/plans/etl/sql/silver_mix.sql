SELECT isEstimated, estimationMethod, breakdownType, ${measures},
    zone, datetime, updatedAt, ingestion_timestamp, temporalGranularity,
    year(datetime)::INT AS year, month(datetime)::TINYINT AS month, day(datetime)::TINYINT AS day
FROM (${explode_history})
QUALIFY row_number() OVER (
    PARTITION BY zone, datetime
    ORDER BY ingestion_timestamp DESC, payload_id DESC, position DESC) = 1
