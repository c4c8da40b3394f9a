WITH texts AS (
    SELECT *, json_extract_string(entry, [
        '$.mix.nuclear', '$.mix.geothermal', '$.mix.biomass', '$.mix.coal', '$.mix.wind',
        '$.mix.solar', '$.mix.hydro', '$.mix.gas', '$.mix.oil', '$.mix.unknown',
        '$.mix."hydro storage".charge', '$.mix."hydro storage".discharge',
        '$.mix."battery storage".charge', '$.mix."battery storage".discharge',
        '$.mix.flows.imports', '$.mix.flows.exports']) AS spelled
    FROM (${response_entries})
    WHERE signal = 'mix'
),
numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(t, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(t AS DOUBLE) END
        FOR t IN spelled] AS n
    FROM texts
)
SELECT response_id, position, zone, datetime, updatedAt,
    CASE WHEN json_type(entry, '$.isEstimated') = 'BOOLEAN'
            THEN json_extract_string(entry, '$.isEstimated') = 'true'
        WHEN json_type(entry, '$.mix.isEstimated') = 'BOOLEAN'
            THEN json_extract_string(entry, '$.mix.isEstimated') = 'true' END AS isEstimated,
    n[1] AS nuclear, n[2] AS geothermal, n[3] AS biomass, n[4] AS coal, n[5] AS wind,
    n[6] AS solar, n[7] AS hydro, n[8] AS gas, n[9] AS oil, n[10] AS "unknown",
    n[11] AS hydro_storage_charge, n[12] AS hydro_storage_discharge,
    n[13] AS battery_storage_charge, n[14] AS battery_storage_discharge,
    n[15] AS flows_imports, n[16] AS flows_exports,
    (list_count(spelled || [datetime_text, updated_text])
        - list_count(n) - list_count([datetime, updatedAt]))::INT AS bad_values
FROM numbers
