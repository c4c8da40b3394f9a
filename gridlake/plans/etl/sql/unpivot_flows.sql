WITH entries AS (${flow_entries}),
flows AS (
    SELECT *, 'import' AS direction, unnest(map_entries(entry."import")) AS flow FROM entries
    UNION ALL
    SELECT *, 'export', unnest(map_entries(entry."export")) FROM entries
)
SELECT payload_id, position, zone, datetime, updatedAt, temporalGranularity, ingestion_timestamp,
    direction, flow.key AS flow_zone, flow.value AS power_mw
FROM flows
WHERE sound AND flow.value IS NOT NULL
