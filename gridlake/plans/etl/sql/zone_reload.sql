WITH fresh AS (SELECT * FROM (${silver_mix}) WHERE zone = 'XHUB' AND datetime IS NOT NULL),
reloaded_table AS (
    SELECT *, true AS reloaded FROM fresh
    UNION ALL BY NAME
    SELECT *, false AS reloaded FROM (${latest_mix}) AS kept
    WHERE NOT EXISTS (
        SELECT 1 FROM fresh
        WHERE fresh.zone = kept.zone AND fresh.datetime::DATE = kept.datetime::DATE)
)
SELECT zone, datetime::DATE AS date, count(*) AS row_count, sum(${generation}) AS generation_mwh,
    max(ingestion_timestamp) AS last_ingestion, reloaded
FROM reloaded_table
GROUP BY ALL
