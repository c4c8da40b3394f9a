WITH zones AS (SELECT DISTINCT zone FROM api_responses WHERE zone IS NOT NULL),
planned AS (
    SELECT 'mix' AS signal, zone, '/electricity-mix/history' AS path, 'hourly' AS granularity
    FROM zones
    UNION ALL SELECT 'flows', zone, '/electricity-flows/history', 'hourly' FROM zones
    UNION ALL SELECT 'zones', NULL, '/zones', NULL
),
newest AS (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (
        PARTITION BY signal, zone ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT planned.*, source_url, status, sha256(body) AS body_sha256
FROM planned
LEFT JOIN newest
    ON planned.signal = newest.signal AND planned.zone IS NOT DISTINCT FROM newest.zone
