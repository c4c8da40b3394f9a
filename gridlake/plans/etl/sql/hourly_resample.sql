WITH entries AS (
    SELECT 'mix' AS signal, payload_id, position, zone, datetime, ingestion_timestamp, sound, unit
    FROM (${mix_entries}) JOIN (SELECT payload_id, unit FROM mix_payloads) USING (payload_id)
    UNION ALL
    SELECT 'flows', payload_id, position, zone, datetime, ingestion_timestamp, sound, unit
    FROM (${flow_entries}) JOIN (SELECT payload_id, unit FROM flow_payloads) USING (payload_id)
),
chosen AS (
    SELECT *, date_trunc('hour', datetime) AS hour
    FROM entries
    WHERE sound AND datetime IS NOT NULL AND zone IS NOT NULL AND unit IN ('MW', 'kW')
    QUALIFY position = max(position) OVER (PARTITION BY signal, payload_id, datetime)
        AND rank() OVER (
            PARTITION BY signal, zone, hour ORDER BY ingestion_timestamp DESC, payload_id DESC) = 1
),
counted AS (SELECT *, count(*) OVER (PARTITION BY signal, zone, hour)::INT AS samples FROM chosen),
series AS (
    SELECT 'mix' AS signal, payload_id, position, measure, NULL AS flow_zone, amount
    FROM (UNPIVOT (${explode_history}) ON ${measures} INTO NAME measure VALUE amount)
    UNION ALL
    SELECT 'flows', payload_id, position, direction, flow_zone, power_mw FROM (${unpivot_flows})
)
SELECT signal, zone, hour AS datetime, measure, flow_zone,
    sum(amount / if(unit = 'kW', 1000, 1)) / samples AS power_mw,
    samples, payload_id, unit AS source_unit
FROM counted JOIN series USING (signal, payload_id, position)
GROUP BY signal, zone, hour, measure, flow_zone, samples, payload_id, unit
