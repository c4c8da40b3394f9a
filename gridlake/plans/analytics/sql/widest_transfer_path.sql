WITH RECURSIVE links AS (
    SELECT from_zone, to_zone, max(greatest(export_mw, import_mw)) AS capacity
    FROM (${transfers})
    GROUP BY ALL
    HAVING capacity > 0
),
routes AS (
    SELECT to_zone AS zone, capacity AS width FROM links WHERE from_zone = 'XHUB'
    UNION
    SELECT to_zone, least(width, capacity) FROM routes JOIN links ON from_zone = zone
)
SELECT zone, max(width) AS transfer_mw, capacity AS direct_mw
FROM routes
LEFT JOIN links ON from_zone = 'XHUB' AND to_zone = zone
WHERE zone <> 'XHUB'
GROUP BY ALL
