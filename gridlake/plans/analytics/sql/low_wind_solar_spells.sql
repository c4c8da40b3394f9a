WITH low AS (
    SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY zone ORDER BY datetime)) AS spell
    FROM (${hourly_mix})
    WHERE total_mw > 0 AND 10 * (wind + coalesce(solar, 0)) < total_mw
)
SELECT zone, min(datetime) AS first_hour, max(datetime) AS last_hour, count(*) AS hours,
    sum(total_mw) AS total_mwh, coalesce(sum(list_sum([coal, gas, oil])), 0) AS fossil_mwh,
    coalesce(sum(flows_imports), 0) - coalesce(sum(flows_exports), 0) AS net_import_mwh
FROM low
GROUP BY zone, spell
HAVING count(*) >= 12
