WITH entries AS (
    SELECT response_id, signal, body_zone AS zone,
        date_trunc('millisecond', fetched_at) AS ingestion_timestamp,
        unnest(range(history_records))::INT AS position,
        unnest(json_extract(document, '$.history[*]')) AS entry
    FROM (${triaged})
    WHERE history_records IS NOT NULL
)
SELECT *,
    json_extract_string(entry, '$.datetime') AS datetime_text,
    json_extract_string(entry, '$.updatedAt') AS updated_text,
    ${parsed_times}
FROM entries
