SELECT m.payload_id AS mix_payload_id, f.payload_id AS flow_payload_id,
    coalesce(m.zone, f.zone) AS zone,
    len(m.history)::INT AS mix_records, len(f.history)::INT AS flow_records,
    CASE WHEN f.payload_id IS NULL THEN 'mix_only' WHEN m.payload_id IS NULL THEN 'flows_only'
        ELSE 'paired' END AS state
FROM mix_payloads AS m
FULL JOIN flow_payloads AS f
    ON m.zone = f.zone
    AND abs(epoch_ms(m.ingestion_timestamp::TIMESTAMP)
        - epoch_ms(f.ingestion_timestamp::TIMESTAMP)) <= 1000
