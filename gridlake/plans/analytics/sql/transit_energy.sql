WITH hours AS (
    SELECT zone, datetime, sum(greatest(import_mw - export_mw, 0)) AS inflow,
        sum(greatest(export_mw - import_mw, 0)) AS outflow
    FROM (${border_hours})
    GROUP BY ALL
)
SELECT zone, datetime::DATE AS date, sum(inflow) AS inflow_mwh, sum(outflow) AS outflow_mwh,
    sum(least(inflow, outflow)) AS transit_mwh,
    count(*) FILTER (inflow > 0 AND outflow > 0) AS transit_hours
FROM hours
GROUP BY ALL
