WITH totals AS (
    SELECT zone, datetime, unnest(['import', 'export']) AS direction,
        unnest([flows_imports, flows_exports]) AS mix_mw
    FROM (${located_mix})
),
borders AS (
    SELECT zone, datetime, direction, sum(power_mw) AS border_mw
    FROM (${located_flows})
    GROUP BY ALL
)
SELECT *, coalesce(mix_mw, 0) - coalesce(border_mw, 0) AS difference_mw,
    CASE WHEN mix_mw IS NULL THEN 'no_mix_total' WHEN border_mw IS NULL THEN 'no_border_rows'
        ELSE 'mismatch' END AS issue
FROM totals
FULL JOIN borders USING (zone, datetime, direction)
WHERE abs(difference_mw) > 1
