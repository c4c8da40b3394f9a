WITH RECURSIVE flows AS (SELECT *, datetime::DATE AS date FROM (${located_flows})),
zones AS (
    SELECT datetime::DATE AS date, zone FROM (${located_mix})
    UNION SELECT date, zone FROM flows
    UNION SELECT date, flow_zone FROM flows
),
links AS (
    SELECT date, zone AS src, flow_zone AS dst FROM flows WHERE power_mw <> 0
    UNION SELECT date, flow_zone, zone FROM flows WHERE power_mw <> 0
),
reach AS (
    SELECT date, zone, zone AS reached FROM zones
    UNION
    SELECT reach.date, zone, dst FROM reach JOIN links ON links.date = reach.date AND src = reached
)
SELECT date, zone, min(reached) AS island, count(*) AS island_size FROM reach GROUP BY ALL
