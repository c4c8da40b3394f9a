SELECT zone, datetime, updatedAt, ingestion_timestamp, isEstimated, ${measures}
FROM (${silver_mix})
