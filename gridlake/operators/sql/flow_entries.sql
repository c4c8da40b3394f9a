WITH entries AS (
    SELECT payload_id, zone, temporalGranularity,
        ingestion_timestamp::TIMESTAMP AS ingestion_timestamp,
        unnest(range(len(history)))::INT AS position,
        unnest(history) AS entry
    FROM flow_payloads
)
SELECT *, entry.datetime AS datetime_text, entry.updatedAt AS updated_text, ${parsed_times}
FROM entries
