WITH pairs AS (
    SELECT DISTINCT least(zone, flow_zone) AS zone_a, greatest(zone, flow_zone) AS zone_b
    FROM flow_readings
    WHERE zone <> flow_zone
),
winds AS (SELECT zone, datetime, wind FROM (${located_mix}) WHERE wind IS NOT NULL),
shared AS (
    SELECT zone_a, zone_b, a.wind AS x, b.wind AS y
    FROM pairs
    JOIN winds AS a ON a.zone = zone_a
    JOIN winds AS b ON b.zone = zone_b AND b.datetime = a.datetime
)
SELECT zone_a, zone_b, count(x) AS shared_hours,
    CASE WHEN count(x) >= 24 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
        AS correlation
FROM pairs
LEFT JOIN shared USING (zone_a, zone_b)
GROUP BY ALL
