WITH incoming AS (
    SELECT zone,
        last(zoneName ORDER BY fetched_at, response_id) FILTER (zoneName IS NOT NULL) AS name
    FROM (${listed_names})
    GROUP BY zone
)
SELECT coalesce(known.zone, incoming.zone) AS zone,
    coalesce(name, known.zoneName) AS zoneName, known.zoneName AS previous_name,
    CASE WHEN known.zone IS NULL THEN 'inserted'
        WHEN name IS NOT NULL AND name IS DISTINCT FROM known.zoneName THEN 'renamed'
        ELSE 'kept' END AS action
FROM zone_lookup AS known
FULL JOIN incoming ON known.zone = incoming.zone
