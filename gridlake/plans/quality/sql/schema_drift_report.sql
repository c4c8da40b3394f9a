WITH documents AS (
    SELECT signal, response_id, fetched_at, document
    FROM (${triaged})
    WHERE signal IN ('mix', 'flows') AND json_type(document) = 'OBJECT'
),
entries AS (
    SELECT * EXCLUDE (document), unnest(json_extract(document, '$.history[*]')) AS entry
    FROM documents
),
objects AS (
    SELECT signal, response_id, fetched_at, 'payload' AS level, document AS object FROM documents
    UNION ALL SELECT signal, response_id, fetched_at, 'entry', entry FROM entries
    UNION ALL SELECT signal, response_id, fetched_at, 'mix', json_extract(entry, '$.mix')
    FROM entries
),
fields AS (
    SELECT *, unnest(map_entries(try_cast(object AS MAP(VARCHAR, JSON)))) AS found
    FROM objects
    WHERE json_type(object) = 'OBJECT'
),
seen AS (
    SELECT signal, level, found.key AS field,
        CASE coalesce(json_type(found.value), 'NULL')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
        count(*) AS occurrences, count(DISTINCT response_id) AS responses,
        min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM fields
    GROUP BY ALL
)
SELECT *,
    CASE WHEN level = 'payload' THEN field IN (
            'zone', 'temporalGranularity', 'unit', 'history', 'ingestion_timestamp', 'source_url')
        WHEN signal = 'flows'
            THEN level = 'entry' AND field IN ('datetime', 'updatedAt', 'import', 'export')
        WHEN field IN ('isEstimated', 'estimationMethod', 'breakdownType') THEN true
        WHEN level = 'entry' THEN field IN ('datetime', 'updatedAt', 'mix')
        ELSE field IN ('nuclear', 'geothermal', 'biomass', 'coal', 'wind', 'solar', 'hydro', 'gas',
            'oil', 'unknown', 'hydro storage', 'battery storage', 'flows') END AS declared
FROM seen
