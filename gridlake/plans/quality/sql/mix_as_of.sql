WITH known AS (
    SELECT zone, datetime, ingestion_timestamp, isEstimated, ${sources}
    FROM (${mix_fetches})
    WHERE ingestion_timestamp <= TIMESTAMP '2024-12-31 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY zone, datetime ORDER BY ingestion_timestamp DESC) = 1
)
SELECT known.*, [${sources}] IS DISTINCT FROM today AS revised_later
FROM known
JOIN (SELECT zone, datetime, [${sources}] AS today FROM (${latest_mix})) USING (zone, datetime)
