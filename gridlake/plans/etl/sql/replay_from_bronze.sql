WITH mix AS (SELECT *, datetime::DATE AS date FROM (${silver_mix})),
flows AS (SELECT *, datetime::DATE AS date FROM (${silver_flows})),
totals AS (
    SELECT 'silver_mix' AS table_name, zone, date, count(*) AS row_count, sum(${generation}) AS mwh
    FROM mix GROUP BY ALL
    UNION ALL
    SELECT 'silver_flows', zone, date, count(*), sum(power_mw) FROM flows GROUP BY ALL
    UNION ALL
    SELECT 'gold_' || direction || 's', zone, date,
        count(DISTINCT (flow_zone, ingestion_timestamp)), sum(power_mw)
    FROM flows GROUP BY ALL
    UNION ALL
    SELECT 'gold_relative_mix', zone, date, count(DISTINCT ingestion_timestamp), NULL
    FROM mix GROUP BY ALL
)
SELECT totals.*, CASE WHEN table_name LIKE 'gold%' THEN zoneName END AS zone_name
FROM totals
LEFT JOIN zone_lookup ON zone_lookup.zone = totals.zone
