SELECT listed.key AS zone, fetched_at, response_id,
    CASE WHEN json_type(listed.value, '$.zoneName') = 'VARCHAR'
        THEN json_extract_string(listed.value, '$.zoneName') END AS zoneName
FROM (
    SELECT fetched_at, response_id, unnest(map_entries(document::MAP(VARCHAR, JSON))) AS listed
    FROM (${triaged})
    WHERE signal = 'zones' AND outcome = 'accepted'
)
