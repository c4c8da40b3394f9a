WITH readings AS (
    SELECT 'mix' AS signal, [zone] AS key, datetime, ingestion_timestamp, ${generation} AS mw
    FROM (${mix_rows})
    UNION ALL
    SELECT 'flows', [zone, direction, flow_zone], datetime, ingestion_timestamp, power_mw
    FROM (${flow_rows})
),
keys AS (
    SELECT signal, datetime, arg_max(mw, ingestion_timestamp) AS mw,
        CASE WHEN min(ingestion_timestamp) >= TIMESTAMP '2025-01-02' THEN 'missing'
            WHEN max(ingestion_timestamp) >= TIMESTAMP '2025-01-02' THEN 'changed'
            ELSE 'equal' END AS state
    FROM readings
    GROUP BY signal, key, datetime
)
SELECT signal, datetime::DATE AS date,
    count(*) FILTER (state = 'missing') AS missing_rows,
    count(*) FILTER (state = 'changed') AS changed_rows,
    count(*) FILTER (state = 'equal') AS equal_rows,
    bool_or(state <> 'equal') AS repaired, count(*) AS mirror_rows, sum(mw) AS mirror_mwh
FROM keys
GROUP BY ALL
