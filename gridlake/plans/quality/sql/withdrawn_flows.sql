WITH flows AS (
    SELECT *,
        ingestion_timestamp < max(ingestion_timestamp) OVER (PARTITION BY zone, datetime)
            AS withdrawn
    FROM (${located_flows})
)
SELECT zone, datetime::DATE AS date, direction, count(*) FILTER (withdrawn) AS withdrawn_rows,
    sum(power_mw) FILTER (withdrawn) AS withdrawn_mwh, sum(power_mw) AS total_mwh
FROM flows
GROUP BY ALL
HAVING withdrawn_rows > 0
