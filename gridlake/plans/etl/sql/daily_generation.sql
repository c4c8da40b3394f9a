WITH days AS (
    SELECT zone, date, ingestion_timestamp, count(*) AS readings,
        coalesce(sum(COLUMNS(* EXCLUDE (zone, date, ingestion_timestamp))), 0)
    FROM (SELECT zone, datetime::DATE AS date, ingestion_timestamp, ${sources} FROM (${latest_mix}))
    GROUP BY zone, date, ingestion_timestamp
)
SELECT zone, date, ingestion_timestamp, ${sources}, ${generation} AS total_mw, readings FROM days
