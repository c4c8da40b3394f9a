WITH payloads AS (
    SELECT 'mix' AS signal, payload_id, zone, unit, temporalGranularity, len(history) AS entries
    FROM mix_payloads
    UNION ALL
    SELECT 'flows', payload_id, zone, unit, temporalGranularity, len(history) FROM flow_payloads
),
entries AS (
    SELECT 'mix' AS signal, payload_id, zone, position, datetime, updatedAt,
        least(entry.mix.nuclear, entry.mix.geothermal, entry.mix.biomass, entry.mix.coal,
            entry.mix.wind, entry.mix.solar, entry.mix.hydro, entry.mix.gas, entry.mix.oil,
            entry.mix."unknown") AS lowest,
        lowest IS NULL AS lacks_values
    FROM (${mix_entries})
    WHERE position IS NOT NULL
    UNION ALL
    SELECT 'flows', payload_id, zone, position, datetime, updatedAt,
        list_min(list_concat(map_values(entry."import"), map_values(entry."export"))),
        entry."import" IS NULL AND entry."export" IS NULL
    FROM (${flow_entries})
),
checks AS (
    SELECT signal, payload_id, zone, unnest([
        CASE WHEN zone IS NULL OR zone = '' THEN 'no_zone' END,
        CASE WHEN unit IS DISTINCT FROM 'MW' THEN 'bad_unit' END,
        CASE WHEN temporalGranularity IS DISTINCT FROM 'hourly' THEN 'bad_granularity' END,
        CASE WHEN entries IS NULL OR entries = 0 THEN 'no_history' END]) AS rule
    FROM payloads
    UNION ALL
    SELECT signal, payload_id, zone, unnest([
        CASE WHEN datetime IS NULL THEN 'bad_datetime' END,
        CASE WHEN updatedAt IS NULL THEN 'bad_updated_at' END,
        CASE WHEN datetime <> date_trunc('hour', datetime) THEN 'off_hour' END,
        CASE WHEN datetime IS NOT NULL AND seen > 1 THEN 'repeated_hour' END,
        CASE WHEN lacks_values THEN 'no_values' END,
        CASE WHEN lowest < 0 THEN 'negative_value' END])
    FROM (
        SELECT *, row_number() OVER (PARTITION BY signal, payload_id, datetime) AS seen FROM entries
    )
)
SELECT *, count(*) AS violations FROM checks WHERE rule IS NOT NULL GROUP BY ALL
