WITH entries AS (
    SELECT payload_id, zone, temporalGranularity,
        ingestion_timestamp::TIMESTAMP AS ingestion_timestamp,
        unnest(CASE WHEN len(history) > 0 THEN range(len(history)) ELSE [NULL] END)::INT
            AS position,
        unnest(history) AS entry
    FROM mix_payloads
)
SELECT *, entry.datetime AS datetime_text, entry.updatedAt AS updated_text, ${parsed_times}
FROM entries
