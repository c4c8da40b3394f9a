WITH parsed AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM (${responses})
)
SELECT *,
    CASE WHEN status IS NULL THEN 'no_response'
        WHEN status <> 200 THEN 'http_error'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN signal <> 'zones' AND json_type(document, '$.history') IS DISTINCT FROM 'ARRAY'
            THEN 'no_history'
        ELSE 'accepted' END AS outcome,
    CASE WHEN outcome = 'accepted' AND signal <> 'zones'
        THEN json_array_length(document, '$.history')::INT END AS history_records,
    CASE WHEN json_type(document, '$.zone') = 'VARCHAR'
        THEN json_extract_string(document, '$.zone') END AS body_zone
FROM parsed
