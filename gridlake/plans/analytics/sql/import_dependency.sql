WITH shared AS (
    SELECT *, date_trunc('month', datetime)::DATE AS month
    FROM (${border_hours})
    JOIN (SELECT zone, datetime, total_mw FROM (${located_mix})) USING (zone, datetime)
),
generated AS (
    SELECT zone, month, count(*) AS hours, sum(total_mw) AS generation_mwh
    FROM (SELECT DISTINCT zone, month, datetime, total_mw FROM shared)
    GROUP BY ALL
),
supplied AS (
    SELECT zone, month, flow_zone, sum(import_mw) AS mwh FROM shared GROUP BY ALL HAVING mwh > 0
)
SELECT zone, month, hours, generation_mwh, coalesce(sum(mwh), 0) AS imports_mwh,
    count(mwh) AS suppliers,
    CASE WHEN generation_mwh + imports_mwh > 0
        THEN imports_mwh / (generation_mwh + imports_mwh) END AS import_share,
    sum(mwh * mwh) / (imports_mwh * imports_mwh) AS concentration
FROM generated
LEFT JOIN supplied USING (zone, month)
GROUP BY zone, month, hours, generation_mwh
