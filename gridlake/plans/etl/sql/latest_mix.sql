SELECT * FROM (${mix_rows})
QUALIFY row_number() OVER (PARTITION BY zone, datetime ORDER BY ingestion_timestamp DESC) = 1
