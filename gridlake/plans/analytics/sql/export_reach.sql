WITH RECURSIVE links AS (${net_export_links}),
reached(date, zone, hops, via_zone) USING KEY (date, zone) AS (
    SELECT DISTINCT date, src, 0, src FROM links WHERE src = 'XHUB'
    UNION ALL
    SELECT links.date, dst, min(hops) + 1, min(src)
    FROM reached
    JOIN links ON links.date = reached.date AND src = reached.zone
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reached AS known WHERE known.date = links.date AND known.zone = dst)
    GROUP BY links.date, dst
)
SELECT * FROM reached WHERE hops > 0
