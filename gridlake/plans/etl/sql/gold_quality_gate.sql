WITH readings AS (
    SELECT 'mix' AS signal, zone, datetime, temporalGranularity,
        coalesce(${sources}) IS NULL AS no_values, [ingestion_timestamp::VARCHAR] AS gold_row
    FROM (${latest_mix})
    UNION ALL
    SELECT 'flows', zone, datetime, temporalGranularity,
        false, [ingestion_timestamp::VARCHAR, direction, flow_zone]
    FROM (${latest_flows})
),
days AS (
    SELECT signal, zone, date, count(*) AS readings, count(DISTINCT gold_row) AS gold_rows,
        concat_ws(',',
            CASE WHEN count(DISTINCT datetime) FILTER (datetime = date_trunc('hour', datetime)) < 24
                THEN 'missing_hours' END,
            CASE WHEN zone IS NULL OR date IS NULL THEN 'no_key' END,
            CASE WHEN bool_or(no_values) THEN 'no_values' END,
            CASE WHEN bool_or(datetime <> date_trunc('hour', datetime)
                OR temporalGranularity IS DISTINCT FROM 'hourly') THEN 'not_hourly' END
        ) AS broken
    FROM (SELECT *, datetime::DATE AS date FROM readings)
    GROUP BY signal, zone, date
)
SELECT signal, zone, date, broken,
    if(broken = '', 0, readings) AS held_rows, if(broken = '', gold_rows, 0) AS gold_rows,
    zoneName AS zone_name
FROM days LEFT JOIN zone_lookup USING (zone)
