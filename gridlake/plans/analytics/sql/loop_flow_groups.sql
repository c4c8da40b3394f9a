WITH RECURSIVE links AS (${net_export_links}),
reach AS (
    SELECT date, src, dst FROM links
    UNION
    SELECT reach.date, reach.src, links.dst
    FROM reach
    JOIN links ON links.date = reach.date AND links.src = reach.dst
),
mutual AS (SELECT date, src, dst FROM reach INTERSECT SELECT date, dst, src FROM reach)
SELECT date, src AS zone, min(dst) AS loop_group, count(*) AS group_size,
    sum(mwh) AS internal_export_mwh
FROM mutual
LEFT JOIN links USING (date, src, dst)
GROUP BY ALL
