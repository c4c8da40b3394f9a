SELECT direction, flow_zone, power_mw,
    zone, datetime, updatedAt, ingestion_timestamp, temporalGranularity,
    year(datetime)::INT AS year, month(datetime)::TINYINT AS month, day(datetime)::TINYINT AS day
FROM (${unpivot_flows})
QUALIFY row_number() OVER (
    PARTITION BY zone, datetime, direction, flow_zone
    ORDER BY ingestion_timestamp DESC, payload_id DESC, position DESC) = 1
