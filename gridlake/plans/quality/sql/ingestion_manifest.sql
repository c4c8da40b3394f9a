SELECT response_id, signal, source_url, fetched_at::DATE AS ingestion_date,
    strlen(body) AS body_bytes, sha256(body) AS sha256,
    first_value(response_id) OVER same_content AS first_response_id,
    row_number() OVER same_content > 1 AS is_repeat
FROM (${responses})
WHERE status = 200 AND body IS NOT NULL
WINDOW same_content AS (PARTITION BY signal, body ORDER BY fetched_at, response_id)
