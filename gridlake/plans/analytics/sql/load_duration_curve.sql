WITH curves AS (
    SELECT zone, count(*) AS hours, list(load_mw ORDER BY load_mw DESC) AS loads,
        unnest(range(0, 101, 5))::INT AS exceeded_pct
    FROM (${hourly_load})
    GROUP BY zone
),
points AS (SELECT *, loads[greatest((exceeded_pct * hours + 99) // 100, 1)] AS load_mw FROM curves)
SELECT zone, exceeded_pct, hours, load_mw,
    list_sum([greatest(mw - load_mw, 0) FOR mw IN loads]) AS energy_above_mwh
FROM points
