WITH hours AS (
    SELECT zone, datetime, datetime::DATE AS date, unnest(['hydro', 'battery']) AS technology,
        unnest([hydro_storage_charge, battery_storage_charge]) AS charge,
        unnest([hydro_storage_discharge, battery_storage_discharge]) AS discharge
    FROM (${located_mix})
),
levels AS (
    SELECT *, sum(coalesce(charge, 0) - coalesce(discharge, 0))
        OVER (PARTITION BY zone, date, technology ORDER BY datetime) AS level
    FROM hours
)
SELECT zone, date, technology, coalesce(sum(charge), 0) AS charge_mwh,
    coalesce(sum(discharge), 0) AS discharge_mwh,
    CASE WHEN charge_mwh > 0 THEN discharge_mwh / charge_mwh END AS discharge_ratio,
    greatest(max(level), 0) - least(min(level), 0) AS swing_mwh
FROM levels
GROUP BY zone, date, technology
HAVING count(charge) + count(discharge) > 0
