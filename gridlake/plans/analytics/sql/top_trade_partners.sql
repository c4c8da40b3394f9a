WITH months AS (
    SELECT zone, date_trunc('month', datetime)::DATE AS month, direction, flow_zone,
        sum(power_mw) AS mwh
    FROM (${located_flows})
    GROUP BY ALL
    HAVING mwh > 0
),
ranked AS (
    SELECT *, row_number() OVER (market ORDER BY mwh DESC, flow_zone)::INT AS partner_rank,
        mwh / sum(mwh) OVER market AS share
    FROM months
    WINDOW market AS (PARTITION BY zone, month, direction)
)
SELECT r.zone, r.month, r.direction, r.partner_rank, r.flow_zone, zoneName AS flow_zone_name,
    r.mwh, r.share, earlier.partner_rank AS previous_rank
FROM ranked AS r
LEFT JOIN ranked AS earlier
    ON earlier.zone = r.zone AND earlier.direction = r.direction
    AND earlier.flow_zone = r.flow_zone AND earlier.month = r.month - INTERVAL 1 MONTH
LEFT JOIN zone_lookup ON zone_lookup.zone = r.flow_zone
WHERE r.partner_rank <= 3
