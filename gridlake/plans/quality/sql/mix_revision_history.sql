WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER in_order AS starts_version
    FROM (SELECT *, [isEstimated::DOUBLE, ${sources}] AS state FROM (${mix_fetches}))
    WINDOW in_order AS (PARTITION BY zone, datetime ORDER BY ingestion_timestamp)
),
versions AS (
    SELECT zone, datetime, version, min(ingestion_timestamp) AS valid_from, count(*) AS fetches,
        isEstimated, total_mw
    FROM (
        SELECT *, count(*) FILTER (starts_version)
            OVER (PARTITION BY zone, datetime ORDER BY ingestion_timestamp)::INT AS version
        FROM marked
    )
    GROUP BY ALL
)
SELECT zone, datetime, version, valid_from,
    lead(valid_from) OVER (PARTITION BY zone, datetime ORDER BY version) AS valid_to,
    fetches, isEstimated, total_mw
FROM versions
