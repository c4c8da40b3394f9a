SELECT 'electricity_' || signal || strftime(fetched_at, '/year=%Y/month=%m/day=%d') AS folder,
    strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS ingestion_timestamp,
    source_url, body_zone AS zone, history_records,
    array_to_string(
        list_sort(list_distinct(json_keys(document) || ['ingestion_timestamp', 'source_url'])), ','
    ) AS field_names
FROM (${triaged})
WHERE signal IN ('mix', 'flows') AND outcome = 'accepted'
