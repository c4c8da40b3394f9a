SELECT * FROM (${flow_rows})
QUALIFY row_number() OVER (
    PARTITION BY zone, datetime, direction, flow_zone ORDER BY ingestion_timestamp DESC) = 1
