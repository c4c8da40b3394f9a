SELECT * FROM (
    SELECT 'mix' AS signal, zone, datetime FROM (${mix_rows})
    UNION
    SELECT 'flows', zone, datetime FROM (${flow_rows})
)
WHERE zone IS NOT NULL AND datetime = date_trunc('hour', datetime)
